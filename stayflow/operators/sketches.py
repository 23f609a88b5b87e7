"""Estimated distinct counts for groups of any size.

A HyperLogLog sketch is mergeable, so it aggregates map-side and costs at most a few kilobytes
per group however many rows the group holds.  The sketch keeps single values while a group has
few of them, so small groups are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 registers per group, under 1% standard error


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, name: str, also: Sequence[Column] = ()) -> DataFrame:
    """``keys``, the ``also`` aggregates and ``name``: distinct non-NULL ``value`` per group
    (NULL keys form a group)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))
    return df.groupBy(*keys).agg(*also, F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))
