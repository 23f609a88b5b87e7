"""Audits of bronze and staging: partition counts, re-delivered keys, values lost to typing,
and how far incrementally kept tables have drifted from current data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.parse import is_cast_failure
from stayflow.operators.relational import require_keys
from stayflow.plans.layers import Bronze
from stayflow.plans.staging import STAGING_KEYS, TYPED_COLUMNS
from stayflow.sources.schemas import ENTITIES

# Bronze tables in report order.
ENTITY_ORDER = ("hosts", "listings", "bookings", "reviews")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def bronze_partition_counts(bronze: Bronze) -> DataFrame:
    """Rows, distinct keys and NULL keys per entity and ingestion date."""
    frames = []
    for name in ENTITY_ORDER:
        ent = ENTITIES[name]
        k = F.col(ent.key)
        frames.append(
            bronze.table(ent.table).groupBy("ingestion_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(k).alias("distinct_keys"),
                F.count_if(k.isNull()).alias("null_keys"),
            ).select(F.lit(name).alias("entity"), "ingestion_date", "row_count", "distinct_keys", "null_keys")
        )
    return _union(frames)


def redelivered_keys(bronze: Bronze) -> DataFrame:
    """Keys delivered more than once: deliveries, distinct whole rows, first and last date."""
    frames = []
    for name in ENTITY_ORDER:
        ent = ENTITIES[name]
        df = bronze.table(ent.table)
        frames.append(
            df.where(F.col(ent.key).isNotNull()).groupBy(F.col(ent.key).alias("key_value")).agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.count_distinct(F.struct(*[F.col(c) for c in ent.raw_columns])).alias("distinct_rows"),
                F.min("ingestion_date").alias("first_ingestion_date"),
                F.max("ingestion_date").alias("last_ingestion_date"),
            ).where(F.col("deliveries") > 1).select(
                F.lit(name).alias("entity"), "key_value", "deliveries", "distinct_rows",
                "first_ingestion_date", "last_ingestion_date",
            )
        )
    return _union(frames)


def staging_cast_failures(bronze: Bronze) -> DataFrame:
    """Per staged table and typed column: raw values present but typed to NULL, with a sample."""
    sources = {
        "stg_listings": bronze.listings,
        "stg_bookings": bronze.bookings,
        "stg_reviews": bronze.reviews,
        "stg_hosts": bronze.hosts,
    }
    frames = []
    for table, types in TYPED_COLUMNS.items():
        kept = require_keys(sources[table], STAGING_KEYS[table])
        aggs = []
        for raw_col, parser in types.items():
            failed = is_cast_failure(raw_col, parser(raw_col))
            aggs += [
                F.count_if(failed).alias(f"{raw_col}__n"),
                F.min(F.when(failed, F.col(raw_col))).alias(f"{raw_col}__s"),
            ]
        wide = kept.agg(*aggs)
        stacked = wide.select(F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("bigint").alias("failures"),
                F.col(f"{c}__s").alias("sample_value"),
            )
            for c in types
        ])).alias("r"))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.failures", "r.sample_value"))
    return _union(frames)


def frozen_attribute_drift(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored bookings whose frozen city or room type differs from the listing's current values."""
    cur = listings.select(
        F.col("listing_id").alias("__l"), F.col("city").alias("current_city"), F.col("room_type").alias("current_room_type")
    )
    joined = stored.join(cur, stored["listing_id"] == cur["__l"], "inner")
    differs = ~F.col("city").eqNullSafe(F.col("current_city")) | ~F.col("room_type").eqNullSafe(F.col("current_room_type"))
    return joined.where(differs).select(
        "booking_id", "listing_id", F.col("city").alias("stored_city"), "current_city",
        F.col("room_type").alias("stored_room_type"), "current_room_type",
    )


def stale_listing_metrics(stored: DataFrame, full: DataFrame) -> DataFrame:
    """Listings whose stored booking or review counts differ from a full rebuild."""
    s = stored.select("listing_id", F.col("total_bookings").alias("stored_bookings"),
                      F.col("total_reviews").alias("stored_reviews"))
    f = full.select(F.col("listing_id").alias("__l"), F.col("total_bookings").alias("full_bookings"),
                    F.col("total_reviews").alias("full_reviews"))
    joined = s.join(f, s["listing_id"] == f["__l"], "inner")
    return joined.where(
        (F.col("stored_bookings") != F.col("full_bookings")) | (F.col("stored_reviews") != F.col("full_reviews"))
    ).select("listing_id", "stored_bookings", "full_bookings", "stored_reviews", "full_reviews")


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _bronze_counts_sql() -> str:
    parts = [
        f"SELECT '{name}' AS entity, ingestion_date, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT {ENTITIES[name].key}) AS BIGINT) AS distinct_keys, "
        f"CAST(count(*) FILTER (WHERE {ENTITIES[name].key} IS NULL) AS BIGINT) AS null_keys "
        f"FROM {ENTITIES[name].table} GROUP BY ingestion_date"
        for name in ENTITY_ORDER
    ]
    return "\nUNION ALL ".join(parts)


def _redelivered_sql() -> str:
    parts = []
    for name in ENTITY_ORDER:
        ent = ENTITIES[name]
        parts.append(
            f"SELECT '{name}' AS entity, d.k AS key_value, d.deliveries, u.distinct_rows, d.first_ingestion_date, "
            f"d.last_ingestion_date FROM (SELECT {ent.key} AS k, CAST(count(*) AS BIGINT) AS deliveries, "
            f"min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS last_ingestion_date "
            f"FROM {ent.table} WHERE {ent.key} IS NOT NULL GROUP BY {ent.key} HAVING count(*) > 1) d "
            f"JOIN (SELECT {ent.key} AS k, CAST(count(*) AS BIGINT) AS distinct_rows FROM "
            f"(SELECT DISTINCT * FROM {ent.table} WHERE {ent.key} IS NOT NULL) GROUP BY {ent.key}) u ON d.k = u.k"
        )
    return "\nUNION ALL ".join(parts)


def _cast_failures_sql() -> str:
    from stayflow.plans.sql_text import day, dec, whole

    kinds = {
        "stg_listings": ("raw_listings", "listing_id IS NOT NULL AND host_id IS NOT NULL", {
            "price_usd": dec("price_usd", 10, 2), "min_nights": whole("min_nights"),
            "max_nights": whole("max_nights"), "availability_365": whole("availability_365"),
            "rating": dec("rating", 4, 2), "review_count": whole("review_count"),
            "created_at": day("created_at"), "ingestion_date": day("ingestion_date"),
        }),
        "stg_bookings": ("raw_bookings", "booking_id IS NOT NULL AND listing_id IS NOT NULL", {
            "check_in": day("check_in"), "check_out": day("check_out"), "nights": whole("nights"),
            "total_price_usd": dec("total_price_usd", 10, 2), "created_at": day("created_at"),
            "ingestion_date": day("ingestion_date"),
        }),
        "stg_reviews": ("raw_reviews", "review_id IS NOT NULL", {
            **{c: dec(c, 3, 1) for c in ("rating", "cleanliness", "communication", "location", "value")},
            "reviewed_at": day("reviewed_at"), "ingestion_date": day("ingestion_date"),
        }),
        "stg_hosts": ("raw_hosts", "host_id IS NOT NULL", {
            "host_since": day("host_since"), "total_listings": whole("total_listings"),
            "response_rate": dec("response_rate", 5, 2), "acceptance_rate": dec("acceptance_rate", 5, 2),
            "ingestion_date": day("ingestion_date"),
        }),
    }
    parts = []
    for table, (raw, keep, cols) in kinds.items():
        for c, typed in cols.items():
            failed = f"{c} IS NOT NULL AND {typed} IS NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {failed}) AS BIGINT) AS failures, "
                f"min({c}) FILTER (WHERE {failed}) AS sample_value FROM {raw} WHERE {keep}"
            )
    return "\nUNION ALL ".join(parts)


BRONZE_PARTITION_COUNTS_SQL = _bronze_counts_sql()
REDELIVERED_KEYS_SQL = _redelivered_sql()
STAGING_CAST_FAILURES_SQL = _cast_failures_sql()


def _drift_sql(select: str) -> str:
    from stayflow.plans.intermediate import (
        INT_BOOKINGS_ENRICHED_INCREMENTAL_SQL,
        INT_LISTINGS_WITH_METRICS_INCREMENTAL_SQL,
    )
    from stayflow.plans.sql_text import rental_ctes

    return (
        f"WITH {rental_ctes()},\nstored_bookings AS ({INT_BOOKINGS_ENRICHED_INCREMENTAL_SQL}),\n"
        f"stored_listings AS ({INT_LISTINGS_WITH_METRICS_INCREMENTAL_SQL})\n{select}"
    )


FROZEN_ATTRIBUTE_DRIFT_SQL = _drift_sql(
    "SELECT s.booking_id, s.listing_id, s.city AS stored_city, l.city AS current_city, "
    "s.room_type AS stored_room_type, l.room_type AS current_room_type FROM stored_bookings s "
    "JOIN cur_listings l ON s.listing_id = l.listing_id "
    "WHERE s.city IS DISTINCT FROM l.city OR s.room_type IS DISTINCT FROM l.room_type"
)
STALE_LISTING_METRICS_SQL = _drift_sql(
    "SELECT s.listing_id, s.total_bookings AS stored_bookings, f.total_bookings AS full_bookings, "
    "s.total_reviews AS stored_reviews, f.total_reviews AS full_reviews FROM stored_listings s "
    "JOIN int_listings_with_metrics f ON s.listing_id = f.listing_id "
    "WHERE s.total_bookings != f.total_bookings OR s.total_reviews != f.total_reviews"
)
