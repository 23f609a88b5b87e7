"""Reading texts from Arrow batches with little memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS_AT_ONCE = 128


def short_batches(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of fewer rows than Spark does by default.

    Both sides hold a batch in memory; 2,000 long texts are some megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def each_text(texts: pa.Array) -> Iterator[str]:
    """The texts of a batch, few of them unpacked at a time; null texts are empty."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(at, ROWS_AT_ONCE).to_pylist():
            yield text or ""
