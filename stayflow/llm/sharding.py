"""Weighted rendezvous hashing of record keys over shards.

Each key draws a number for every shard and goes to the shard with the highest one, so its
place depends on the key, the shards and their weights only.  A further shard takes the keys
that draw their highest number there and moves no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in this many runs side by side.
RUNS = 1024


def _draw(key: Column, shard: int, weight: float) -> Column:
    """A shard's draw for a key, ``-weight / ln(u)`` with u uniform in (0, 1), and its number."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((F.lit(-float(weight)) / F.ln(u)).alias("draw"), F.lit(-shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key; weights are positive, one for each shard from 0.

    Null keys all go to the same shard; equal keys always do.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    draws = [_draw(key, i, w) for i, w in enumerate(weights)]
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return -best["shard"]


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group's rows are dealt by a hash of the order columns over a fixed number of runs, each
    numbered on its own and shifted by the rows in the runs before it, so even a group that
    holds all rows is numbered in parallel.  Only the counts per run are added up in one place.
    """
    runs = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(RUNS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        runs.groupBy(group, "_run").agg(F.count("*").alias("_rows"))
        .select(
            F.col(group).alias("_group"), F.col("_run").alias("_at"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"),
        )
    )
    within = F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order))
    return (
        runs.withColumn("_n", within)
        .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_run") == F.col("_at")))
        .select(*df.columns, (F.col("_n") - 1 + F.col("_shift")).alias(name))
    )
