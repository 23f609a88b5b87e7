"""Staging models: trim and type raw deliveries without deduplicating them.

A value that does not parse becomes NULL and its row survives; only rows missing their
key are dropped.  Staging is a lazy projection, so it fuses into whatever plan reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.numeric import row_mean
from stayflow.functions.parse import (
    normalize_code,
    parse_flag,
    proper_name,
    safe_date,
    safe_decimal,
    safe_integer,
)
from stayflow.operators.relational import require_keys

# Typed columns of each staged table: (raw column, parser).  Shared with the audit that
# counts values staging turns into NULL.
LISTING_TYPES = {
    "price_usd": lambda c: safe_decimal(c, 10, 2),
    "min_nights": safe_integer,
    "max_nights": safe_integer,
    "availability_365": safe_integer,
    "rating": lambda c: safe_decimal(c, 4, 2),
    "review_count": safe_integer,
    "created_at": safe_date,
    "ingestion_date": safe_date,
}
BOOKING_TYPES = {
    "check_in": safe_date,
    "check_out": safe_date,
    "nights": safe_integer,
    "total_price_usd": lambda c: safe_decimal(c, 10, 2),
    "created_at": safe_date,
    "ingestion_date": safe_date,
}
REVIEW_TYPES = {
    "rating": lambda c: safe_decimal(c, 3, 1),
    "cleanliness": lambda c: safe_decimal(c, 3, 1),
    "communication": lambda c: safe_decimal(c, 3, 1),
    "location": lambda c: safe_decimal(c, 3, 1),
    "value": lambda c: safe_decimal(c, 3, 1),
    "reviewed_at": safe_date,
    "ingestion_date": safe_date,
}
HOST_TYPES = {
    "host_since": safe_date,
    "total_listings": safe_integer,
    "response_rate": lambda c: safe_decimal(c, 5, 2),
    "acceptance_rate": lambda c: safe_decimal(c, 5, 2),
    "ingestion_date": safe_date,
}

TYPED_COLUMNS = {
    "stg_listings": LISTING_TYPES,
    "stg_bookings": BOOKING_TYPES,
    "stg_reviews": REVIEW_TYPES,
    "stg_hosts": HOST_TYPES,
}
STAGING_KEYS = {
    "stg_listings": ("listing_id", "host_id"),
    "stg_bookings": ("booking_id", "listing_id"),
    "stg_reviews": ("review_id",),
    "stg_hosts": ("host_id",),
}


def stg_listings(raw: DataFrame) -> DataFrame:
    """Trimmed text attributes, typed price, nights, availability, rating and dates."""
    t = LISTING_TYPES
    return require_keys(raw, STAGING_KEYS["stg_listings"]).select(
        "listing_id",
        "host_id",
        F.trim("neighbourhood").alias("neighbourhood"),
        F.trim("city").alias("city"),
        F.trim("country").alias("country"),
        F.trim("room_type").alias("room_type"),
        *[t[c](c).alias(c) for c in ("price_usd", "min_nights", "max_nights", "availability_365",
                                      "rating", "review_count", "created_at", "ingestion_date")],
    )


def stg_bookings(raw: DataFrame) -> DataFrame:
    """Typed dates, nights and price; status and payment method trimmed and lower-cased."""
    t = BOOKING_TYPES
    return require_keys(raw, STAGING_KEYS["stg_bookings"]).select(
        "booking_id",
        "listing_id",
        "guest_id",
        "host_id",
        t["check_in"]("check_in").alias("check_in"),
        t["check_out"]("check_out").alias("check_out"),
        t["nights"]("nights").alias("nights"),
        t["total_price_usd"]("total_price_usd").alias("total_price_usd"),
        normalize_code("booking_status").alias("booking_status"),
        normalize_code("payment_method").alias("payment_method"),
        t["created_at"]("created_at").alias("created_at"),
        t["ingestion_date"]("ingestion_date").alias("ingestion_date"),
    )


def stg_reviews(raw: DataFrame) -> DataFrame:
    """Five ratings as DECIMAL(3,1) and the exact mean of the four sub-ratings."""
    t = REVIEW_TYPES
    typed = require_keys(raw, STAGING_KEYS["stg_reviews"]).select(
        "review_id",
        "booking_id",
        "listing_id",
        "reviewer_id",
        *[t[c](c).alias(c) for c in ("rating", "cleanliness", "communication", "location", "value")],
        F.trim("review_text").alias("review_text"),
        t["reviewed_at"]("reviewed_at").alias("reviewed_at"),
        t["ingestion_date"]("ingestion_date").alias("ingestion_date"),
    )
    avg_sub = row_mean(["cleanliness", "communication", "location", "value"], 2).cast("double")
    return typed.select(*typed.columns[:9], avg_sub.alias("avg_sub_rating"), *typed.columns[9:])


def stg_hosts(raw: DataFrame) -> DataFrame:
    """Proper-cased names, lower-cased emails, strict flags, typed rates and dates."""
    t = HOST_TYPES
    return require_keys(raw, STAGING_KEYS["stg_hosts"]).select(
        "host_id",
        proper_name("host_name").alias("host_name"),
        normalize_code("host_email").alias("host_email"),
        t["host_since"]("host_since").alias("host_since"),
        F.trim("city").alias("city"),
        F.trim("country").alias("country"),
        parse_flag("superhost").alias("is_superhost"),
        t["total_listings"]("total_listings").alias("total_listings"),
        t["response_rate"]("response_rate").alias("response_rate"),
        t["acceptance_rate"]("acceptance_rate").alias("acceptance_rate"),
        parse_flag("identity_verified").alias("is_identity_verified"),
        t["ingestion_date"]("ingestion_date").alias("ingestion_date"),
    )


STAGING = {
    "stg_listings": stg_listings,
    "stg_bookings": stg_bookings,
    "stg_reviews": stg_reviews,
    "stg_hosts": stg_hosts,
}


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _staging_sql(name: str) -> str:
    from stayflow.plans.sql_text import rental_ctes

    return f"WITH {rental_ctes()}\nSELECT * FROM {name}"


STG_LISTINGS_SQL = _staging_sql("stg_listings")
STG_BOOKINGS_SQL = _staging_sql("stg_bookings")
STG_REVIEWS_SQL = _staging_sql("stg_reviews")
STG_HOSTS_SQL = _staging_sql("stg_hosts")
