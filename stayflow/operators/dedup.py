"""Newest delivery per key.

Bronze is append-only, so a re-delivered key has several rows.  The newest delivery
is the row with the greatest ``ingestion_date``; rows tied on key and date are ordered
by their remaining columns left to right as text (code point order, NULL lowest), and
the greatest wins.  Exact repeats collapse to one row.

Written as ``row_number() = 1`` over the key, which Spark plans with a partial top-1
limit per key in every task before the shuffle (``WindowGroupLimit``) and a final one
after it: a key delivered millions of times sends one row per input partition, and no
task ever holds a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str = "ingestion_date") -> DataFrame:
    """One row per non-NULL ``key``: its newest delivery, columns and order unchanged."""
    rest = [c for c in df.columns if c not in (key, order_col)]
    newest_first = Window.partitionBy(key).orderBy(
        F.col(order_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]
    )
    ranked = df.where(F.col(key).isNotNull()).withColumn("__rank", F.row_number().over(newest_first))
    return ranked.where(F.col("__rank") == 1).drop("__rank")
