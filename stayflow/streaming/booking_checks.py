"""Running data-quality counts per delivery date while raw bookings arrive as a stream.

The stream reduces each raw booking row to the facts the checks need (its ingestion
date, its booking id, and which checks it fails) and lands them through Spark's Parquet
file sink, which commits each micro-batch exactly once and resumes from its checkpoint.
The published counts add the facts up per date; a row's id counts as repeated unless the
row is the first with that id, the first being on the id's earliest date, so the counts
are the same whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayflow.functions.parse import is_cast_failure, safe_decimal
from stayflow.operators.relational import tasks_for
from stayflow.sources.schemas import BOOKING_STATUSES

COUNT_COLUMNS = ["rows", "null_booking_id", "null_listing_id", "bad_status", "bad_price", "repeated_booking_id"]


def _paths(state_root: str) -> dict[str, str]:
    r = state_root.rstrip("/")
    return {"facts": f"{r}/facts", "checkpoint": f"{r}/checkpoints/booking_checks"}


def row_facts(rows: DataFrame) -> DataFrame:
    """Per raw booking row: its date, its id, and the checks it fails."""
    status = F.col("booking_status")
    price = F.col("total_price_usd")
    return rows.select(
        "ingestion_date",
        "booking_id",
        F.col("booking_id").isNull().alias("null_booking_id"),
        F.col("listing_id").isNull().alias("null_listing_id"),
        (status.isNotNull() & ~status.isin(list(BOOKING_STATUSES))).alias("bad_status"),
        is_cast_failure(price, safe_decimal(price, 10, 2)).alias("bad_price"),
    )


def start_streaming_booking_checks(bookings: DataFrame, state_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query over a stream of raw bookings rows."""
    paths = _paths(state_root)
    return (
        row_facts(bookings)
        .writeStream.queryName("streaming_booking_checks")
        .format("parquet")
        .option("path", paths["facts"])
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .start()
    )


def counts_from_facts(facts: DataFrame) -> DataFrame:
    """Counts per ingestion date from row facts.

    Ids are dealt to as many tasks as the facts need before they are compared, so no task holds more of
    them as the table grows; an id delivered very often is held once for each date.
    """
    named = facts.where(F.col("booking_id").isNotNull()).select("booking_id", "ingestion_date")
    firsts = (
        named.repartition(tasks_for(facts), "booking_id").distinct()
        .groupBy("booking_id").agg(F.min("ingestion_date").alias("__first"))
        .groupBy(F.col("__first").alias("__d")).agg(F.count(F.lit(1)).alias("__firsts"))
    )
    per_date = facts.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_booking_id").alias("null_booking_id"),
        F.count_if("null_listing_id").alias("null_listing_id"),
        F.count_if("bad_status").alias("bad_status"),
        F.count_if("bad_price").alias("bad_price"),
        F.count("booking_id").alias("__with_id"),
    )
    joined = per_date.join(firsts, per_date["ingestion_date"].eqNullSafe(firsts["__d"]), "left")
    return joined.select(
        "ingestion_date", "rows", "null_booking_id", "null_listing_id", "bad_status", "bad_price",
        (F.col("__with_id") - F.coalesce("__firsts", F.lit(0))).cast("bigint").alias("repeated_booking_id"),
    )


def published_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Counts per ingestion date over every committed batch."""
    return counts_from_facts(spark.read.parquet(_paths(state_root)["facts"]))


# DuckDB reference SQL over raw_bookings: the counts once every date has arrived.
STREAMING_BOOKING_CHECKS_SQL = (
    "WITH firsts AS (SELECT ingestion_date, count(*) AS n FROM (SELECT booking_id, min(ingestion_date) "
    "AS ingestion_date FROM raw_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id) GROUP BY ingestion_date) "
    "SELECT r.ingestion_date, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT) AS null_booking_id, "
    "CAST(count(*) FILTER (WHERE listing_id IS NULL) AS BIGINT) AS null_listing_id, "
    "CAST(count(*) FILTER (WHERE booking_status IS NOT NULL AND booking_status NOT IN "
    "('confirmed', 'cancelled', 'completed', 'pending')) AS BIGINT) AS bad_status, "
    "CAST(count(*) FILTER (WHERE total_price_usd IS NOT NULL AND NOT coalesce(regexp_full_match(trim(total_price_usd), "
    "'[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(trim(total_price_usd) AS DECIMAL(10,2)) IS NOT NULL, false)) AS BIGINT) "
    "AS bad_price, CAST(count(booking_id) - coalesce(max(f.n), 0) AS BIGINT) AS repeated_booking_id "
    "FROM raw_bookings r LEFT JOIN firsts f ON r.ingestion_date = f.ingestion_date GROUP BY r.ingestion_date"
)
