"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date (``TO_CHAR(d, 'YYYY-MM')``)."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date (or ISO date text), whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d).cast("date")).cast("bigint") * F.lit(86400))


def utc_next_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of the day after a date: the end of that UTC day."""
    return F.timestamp_seconds((F.unix_date(_col(d).cast("date")).cast("bigint") + 1) * F.lit(86400))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def stamp(df, run_ts=None, name: str = "_loaded_at"):
    """Add the load time to every row; ``run_ts`` (a value or a column) pins it for
    reproducible runs."""
    if run_ts is None:
        value = F.current_timestamp()
    else:
        value = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return df.withColumn(name, value)
