"""Listing and host history (type-2 snapshots) and the queries that read it.

The snapshot source is the raw delivery (text, not staged), so a reformatted price is
a new version.  A run's source is the newest delivery per key among rows dated up to
the run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.parse import parse_flag
from stayflow.functions.temporal import utc_midnight
from stayflow.operators.dedup import latest_per_key
from stayflow.operators.relational import spread
from stayflow.operators.scd2 import IS_CURRENT, VALID_FROM, VALID_TO, scd2_apply, scd2_replay, version_at
from stayflow.sources.schemas import HOSTS, LISTINGS


@dataclass(frozen=True)
class SnapshotSpec:
    key: str
    columns: tuple[str, ...]  # raw columns kept in each version, in order
    check_cols: tuple[str, ...]  # a change in any of these opens a new version


LISTING_SNAPSHOT = SnapshotSpec(
    key="listing_id",
    columns=tuple(c for c in LISTINGS.raw_columns if c != "created_at"),
    check_cols=("price_usd", "room_type", "availability_365", "rating"),
)
HOST_SNAPSHOT = SnapshotSpec(
    key="host_id",
    columns=tuple(HOSTS.raw_columns),
    check_cols=("superhost", "response_rate", "acceptance_rate", "total_listings"),
)


def replay_history(raw: DataFrame, spec: SnapshotSpec, seen_on: Column | None = None) -> DataFrame:
    """History after one snapshot run per delivery date, in date order, built in one pass.

    ``seen_on`` is the date of the first run that sees each row; by default its
    ``ingestion_date``.  Files that arrive after their date pass their arrival day.
    """
    run = F.col("ingestion_date").cast("date") if seen_on is None else seen_on
    rows = raw.select(*spec.columns, run.alias("_run_date"))
    return scd2_replay(rows, spec.key, spec.check_cols, spec.columns)


def snapshot_run(
    history: DataFrame | None,
    raw: DataFrame,
    spec: SnapshotSpec,
    run_date: str,
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """One snapshot run at ``run_date`` 00:00 UTC over the raw rows dated up to it.

    ``changed_keys`` (one column, the key) limits the source to keys delivered since the
    previous run; other keys cannot change, so the result is the same and far less is read.
    """
    upto = raw.where(F.col("ingestion_date") <= run_date).select(*spec.columns)
    if changed_keys is not None:
        upto = upto.join(changed_keys.select(spec.key).distinct(), spec.key, "left_semi")
    source = latest_per_key(upto, spec.key)
    run_ts = utc_midnight(F.lit(run_date))
    return scd2_apply(history, source, spec.key, spec.check_cols, run_ts)


def listing_price_history(snap: DataFrame, listing_id: str) -> DataFrame:
    """Price versions of one listing in validity order."""
    return (
        snap.where(F.col("listing_id") == listing_id)
        .select("listing_id", "price_usd", VALID_FROM, VALID_TO, IS_CURRENT)
        .orderBy(VALID_FROM)
    )


def listings_as_of(snap: DataFrame, at) -> DataFrame:
    """Every listing as it stood at instant ``at``."""
    t = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return snap.where(version_at(snap, "listing_id", t)).select(
        "listing_id", "host_id", "city", "room_type", "price_usd", "availability_365", "rating", VALID_FROM
    )


def hosts_as_of(snap_hosts: DataFrame, at) -> DataFrame:
    """Every host as it stood at instant ``at``: its superhost flag (read as staging does),
    rates and listing count as delivered text, and when that version began."""
    t = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return snap_hosts.where(version_at(snap_hosts, "host_id", t)).select(
        "host_id", "host_name", "city", "country", parse_flag("superhost").alias("is_superhost"),
        "response_rate", "acceptance_rate", "total_listings", VALID_FROM,
    )


def bookings_with_listing_version(bookings: DataFrame, snap: DataFrame) -> DataFrame:
    """Each booking with the listing version valid at its arrival (ingestion date, 00:00 UTC).

    An equi-join on ``listing_id`` with the validity interval as a join condition; the
    versions of one listing are few, so even a listing holding many bookings joins
    against a handful of rows.  The history is dealt out evenly first, so that Spark can split the
    bookings of such a listing.
    """
    b = bookings.select("booking_id", "listing_id", "ingestion_date", "total_price_usd").withColumn(
        "__t", utc_midnight("ingestion_date")
    )
    v = spread(snap.select(
        F.col("listing_id").alias("__l"),
        F.col("price_usd").alias("version_price_usd"),
        F.col("room_type").alias("version_room_type"),
        F.col(VALID_FROM).alias("version_valid_from"),
        F.col(VALID_TO).alias("__to"),
    ))
    cond = (
        (b["listing_id"] == v["__l"])
        & (v["version_valid_from"] <= b["__t"])
        & (v["__to"].isNull() | (b["__t"] < v["__to"]))
    )
    return b.join(v, cond, "left").select(
        "booking_id", "listing_id", "ingestion_date", "total_price_usd",
        "version_price_usd", "version_room_type", "version_valid_from",
    )


def _consecutive(snap: DataFrame, key: str) -> Window:
    return Window.partitionBy(key).orderBy(VALID_FROM)


def listing_price_changes(snap: DataFrame) -> DataFrame:
    """Per listing: versions, price changes between consecutive versions, first and current price."""
    w = _consecutive(snap, "listing_id")
    prev = F.lag(F.struct(F.col("price_usd"))).over(w)
    marked = snap.withColumn(
        "__changed", prev.isNotNull() & ~F.struct(F.col("price_usd")).eqNullSafe(prev)
    )
    return marked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("__changed").alias("price_changes"),
        F.min_by("price_usd", VALID_FROM).alias("first_price_usd"),
        F.max_by("price_usd", F.col(IS_CURRENT).cast("int")).alias("current_price_usd"),
    )


def superhost_changes(snap_hosts: DataFrame) -> DataFrame:
    """Each change of the superhost flag (read as staging does) between consecutive versions."""
    w = _consecutive(snap_hosts, "host_id")
    flag = parse_flag("superhost")
    with_prev = snap_hosts.select(
        "host_id", VALID_FROM, flag.alias("is_superhost"), F.lag(flag).over(w).alias("was_superhost")
    )
    return with_prev.where(
        F.col("was_superhost").isNotNull() & (F.col("was_superhost") != F.col("is_superhost"))
    ).select("host_id", F.col(VALID_FROM).alias("changed_at"), "was_superhost", "is_superhost")


def history_invariants(snap: DataFrame, key: str) -> DataFrame:
    """Keys breaking an invariant: more than one open version, or overlapping intervals."""
    w = _consecutive(snap, key)
    nxt_from = F.lead(VALID_FROM).over(w)
    checked = snap.select(
        key,
        F.col(VALID_TO).isNull().alias("__open"),
        (nxt_from.isNotNull() & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > nxt_from))).alias("__overlap"),
    )
    return checked.groupBy(key).agg(
        F.count_if("__open").alias("open_versions"), F.count_if("__overlap").alias("overlaps")
    ).where((F.col("open_versions") != 1) | (F.col("overlaps") > 0))


def columns_of(spec: SnapshotSpec) -> Sequence[str]:
    return [*spec.columns, VALID_FROM, VALID_TO, IS_CURRENT]


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _history_sql(select: str) -> str:
    from stayflow.plans.sql_text import SNAP_HOSTS_CTE, SNAP_LISTINGS_CTE, rental_ctes

    return f"WITH {rental_ctes()},\n{SNAP_LISTINGS_CTE},\n{SNAP_HOSTS_CTE}\n{select}"


_CURRENT = "dbt_valid_to IS NULL AS dbt_is_current"
SNAP_LISTINGS_SQL = _history_sql(f"SELECT *, {_CURRENT} FROM snap_listings")
SNAP_HOSTS_SQL = _history_sql(f"SELECT *, {_CURRENT} FROM snap_hosts")
LISTING_PRICE_HISTORY_SQL = _history_sql(
    f"SELECT listing_id, price_usd, dbt_valid_from, dbt_valid_to, {_CURRENT} FROM snap_listings "
    "WHERE listing_id = 'LST-0000000007' ORDER BY dbt_valid_from"
)
LISTINGS_AS_OF_SQL = _history_sql(
    "SELECT listing_id, host_id, city, room_type, price_usd, availability_365, rating, dbt_valid_from "
    "FROM snap_listings WHERE dbt_valid_from <= TIMESTAMP '2024-07-01 00:00:00' "
    "AND (dbt_valid_to IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < dbt_valid_to)"
)
HOSTS_AS_OF_SQL = _history_sql(
    "SELECT host_id, host_name, city, country, coalesce(lower(superhost) = 'true', false) AS is_superhost, "
    "response_rate, acceptance_rate, total_listings, dbt_valid_from FROM snap_hosts "
    "WHERE dbt_valid_from <= TIMESTAMP '2024-07-01 00:00:00' "
    "AND (dbt_valid_to IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < dbt_valid_to)"
)
BOOKINGS_WITH_LISTING_VERSION_SQL = _history_sql(
    "SELECT b.booking_id, b.listing_id, b.ingestion_date, b.total_price_usd, v.price_usd AS version_price_usd, "
    "v.room_type AS version_room_type, v.dbt_valid_from AS version_valid_from FROM cur_bookings b "
    "LEFT JOIN snap_listings v ON b.listing_id = v.listing_id "
    "AND v.dbt_valid_from <= CAST(b.ingestion_date AS TIMESTAMP) "
    "AND (v.dbt_valid_to IS NULL OR CAST(b.ingestion_date AS TIMESTAMP) < v.dbt_valid_to)"
)
LISTING_PRICE_CHANGES_SQL = _history_sql(
    "SELECT listing_id, CAST(count(*) AS BIGINT) AS versions, "
    "CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS price_changes, "
    "first(price_usd ORDER BY dbt_valid_from) AS first_price_usd, "
    "max(price_usd) FILTER (WHERE dbt_valid_to IS NULL) AS current_price_usd FROM ("
    "SELECT *, row_number() OVER w > 1 AND price_usd IS DISTINCT FROM lag(price_usd) OVER w AS changed "
    "FROM snap_listings WINDOW w AS (PARTITION BY listing_id ORDER BY dbt_valid_from)) GROUP BY listing_id"
)
SUPERHOST_CHANGES_SQL = _history_sql(
    "SELECT host_id, changed_at, was_superhost, is_superhost FROM ("
    "SELECT host_id, dbt_valid_from AS changed_at, coalesce(lower(superhost) = 'true', false) AS is_superhost, "
    "lag(coalesce(lower(superhost) = 'true', false)) OVER (PARTITION BY host_id ORDER BY dbt_valid_from) "
    "AS was_superhost FROM snap_hosts) WHERE was_superhost IS NOT NULL AND was_superhost != is_superhost"
)
