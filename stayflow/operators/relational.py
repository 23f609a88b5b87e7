"""Generic relational building blocks: key filters, lookups, metric attachment, conditional aggregates.

Joins are plain equi-joins without hints: Catalyst and adaptive execution pick a
broadcast only when the measured side is under the broadcast threshold, and split
skewed partitions of a sort-merge join otherwise.  Dimensions here (listings, hosts)
grow with the data, so a forced broadcast would not hold at scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


ROWS_PER_TASK = 250_000


def tasks_for(source: DataFrame) -> int:
    """How many tasks to shuffle rows to that come from ``source``, which is counted.

    At least as many as the session shuffles to, and more for large tables, so that what one task
    holds in memory does not grow with the table.
    """
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-source.count() // ROWS_PER_TASK))


@contextmanager
def shuffling_for(source: DataFrame) -> Iterator[None]:
    """What runs meanwhile shuffles to as many tasks as the rows of ``source`` need, so that none spills."""
    conf, name = source.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(tasks_for(source)))
    try:
        yield
    finally:
        conf.set(name, before)


def spread(dim: DataFrame) -> DataFrame:
    """Deal a join's smaller side out evenly, whatever it was partitioned by before.

    Current rows come partitioned by their key.  Joined as they are, only the large side would be
    shuffled, and Spark splits the partition of a hot key only if it shuffles both sides.
    """
    return dim.hint("rebalance")


def enrich(fact: DataFrame, dim: DataFrame, on: str, cols: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Left lookup of dimension columns by one key; unmatched facts get NULLs.

    ``cols`` maps dimension column to output name (or lists names kept as they are).
    The dimension must hold at most one row per key, else facts fan out.
    """
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    right = spread(dim.select(F.col(on).alias("__k"), *[F.col(s).alias(d) for s, d in mapping.items()]))
    return fact.join(right, fact[on] == right["__k"], "left").drop("__k")


def attach_metrics(
    df: DataFrame, metrics: DataFrame, on: str, defaults: Mapping[str, Column | object]
) -> DataFrame:
    """Left join pre-aggregated metrics by key, then fill missing values with defaults.

    A default may be a literal or a column of ``df`` (for example the listing's own rating).
    """
    m = metrics.withColumnRenamed(on, "__k")
    joined = df.join(m, df[on] == m["__k"], "left").drop("__k")
    for name, default in defaults.items():
        d = default if isinstance(default, Column) else F.lit(default)
        joined = joined.withColumn(name, F.coalesce(F.col(name), d))
    return joined


def not_cancelled(status: Column | str) -> Column:
    """``status != 'cancelled'``: a NULL status does not pass."""
    return _col(status) != F.lit("cancelled")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(value: Column | str, cond: Column) -> Column:
    """``SUM(CASE WHEN cond THEN value ELSE 0 END)``."""
    return F.sum(F.when(cond, _col(value)).otherwise(F.lit(0)))


def avg_where(value: Column | str, cond: Column) -> Column:
    """Mean of ``value`` over rows meeting ``cond``; NULL if none qualifies."""
    return F.avg(F.when(cond, _col(value)))


def outside(c: Column | str, lo, hi) -> Column:
    """``NOT BETWEEN lo AND hi`` with inclusive bounds; NULL for a NULL value."""
    return ~_col(c).between(lo, hi)
