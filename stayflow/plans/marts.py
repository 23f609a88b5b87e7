"""Gold marts, rebuilt in full on each run.

All rates and rounded means are computed from exact sums and counts and rounded half
up once (see ``stayflow.functions.numeric``).  Aggregates are conditional counts and
sums in one pass, so each mart is a single partial-then-final hash aggregate per
grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.numeric import exact_mean, mean_as_double, percent
from stayflow.functions.rules import classify
from stayflow.functions.temporal import month_key
from stayflow.operators.relational import attach_metrics, count_where, enrich, spread

MART_LISTINGS_COLUMNS_EXTRA = ["host_name", "is_superhost", "response_rate", "acceptance_rate", "host_since"]
MART_REVENUE_COLUMNS = [
    "city", "country", "room_type", "booking_month", "total_bookings", "confirmed_bookings",
    "cancelled_bookings", "completed_bookings", "total_revenue_usd", "avg_booking_value",
    "cancellation_rate_pct",
]
HOST_PROFILE_COLUMNS = [
    "host_id", "host_name", "host_email", "city", "country", "is_superhost", "host_since",
    "total_listings", "response_rate", "acceptance_rate", "is_identity_verified",
]
RATINGS = ["rating", "cleanliness", "communication", "location", "value"]

# Performance tiers, first match on the rounded mean review rating.
ELITE_MIN_RATING = 4.8  # and a superhost
TOP_RATED_MIN_RATING = 4.5
GOOD_MIN_RATING = 4.0


def mart_listings(listing_metrics: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listing metrics with the host profile and occupancy (bookings per available day, in %)."""
    with_host = enrich(listing_metrics, hosts, "host_id", MART_LISTINGS_COLUMNS_EXTRA)
    occupancy = percent("total_bookings", "availability_365").cast("decimal(20,2)")
    return with_host.select(*listing_metrics.columns, *MART_LISTINGS_COLUMNS_EXTRA, occupancy.alias("occupancy_rate"))


def revenue_partials(bookings: DataFrame, keys: list) -> DataFrame:
    """Additive revenue measures of staged bookings per ``keys``: counts and the sum and
    count of priced non-cancelled bookings.  Partials of disjoint sets of bookings add up."""
    status = F.col("booking_status")
    live = status != F.lit("cancelled")
    return bookings.groupBy(*keys).agg(
        F.count("booking_id").alias("total_bookings"),
        count_where(status == "confirmed").alias("confirmed_bookings"),
        count_where(status == "cancelled").alias("cancelled_bookings"),
        count_where(status == "completed").alias("completed_bookings"),
        F.sum(F.when(live, F.col("total_price_usd"))).cast("decimal(20,2)").alias("live_revenue"),
        F.count(F.when(live, F.col("total_price_usd"))).alias("live_priced"),
    )


def merge_revenue_partials(partials: DataFrame, keys: list) -> DataFrame:
    """Add partials up to coarser ``keys``."""
    return partials.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("total_bookings", "confirmed_bookings", "cancelled_bookings", "completed_bookings")],
        F.sum("live_revenue").cast("decimal(20,2)").alias("live_revenue"),
        F.sum("live_priced").cast("bigint").alias("live_priced"),
    )


def finish_revenue(partials: DataFrame) -> DataFrame:
    """Mart columns from partials grouped by city, country, room type and month."""
    return partials.select(
        "city", "country", "room_type", "booking_month",
        F.col("total_bookings").cast("bigint").alias("total_bookings"),
        F.col("confirmed_bookings").cast("bigint").alias("confirmed_bookings"),
        F.col("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
        F.col("completed_bookings").cast("bigint").alias("completed_bookings"),
        F.coalesce(F.col("live_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue_usd"),
        exact_mean("live_revenue", "live_priced", 2).cast("decimal(14,2)").alias("avg_booking_value"),
        percent("cancelled_bookings", "total_bookings").cast("decimal(20,2)").alias("cancellation_rate_pct"),
    )


def mart_revenue(enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Volume, revenue and cancellations by city, country, room type and check-in month.

    Bookings whose listing is unknown are left out (inner join).  City and room type come
    from the enriched booking (frozen at load), country from the current listing.  Revenue
    excludes cancelled bookings; pending and NULL statuses count in the total only.
    """
    joined = enriched.join(spread(listings.select("listing_id", "country")), "listing_id", "inner")
    keys = ["city", "country", "room_type", month_key("check_in").alias("booking_month")]
    return finish_revenue(revenue_partials(joined, keys))


def mart_revenue_in_full(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """``mart_revenue`` straight from current bookings and listings.

    Bookings are added up per listing and month before the join, so no listing brings more rows
    to it than it has months.
    """
    month = month_key("check_in").alias("booking_month")
    places = listings.select("listing_id", "city", "country", "room_type")
    joined = revenue_partials(bookings, ["listing_id", month]).join(places, "listing_id")
    return finish_revenue(merge_revenue_partials(joined, ["city", "country", "room_type", "booking_month"]))


def host_booking_metrics(enriched: DataFrame) -> DataFrame:
    """Per host over every enriched booking, cancelled ones included."""
    agg = enriched.groupBy("host_id").agg(
        F.count("booking_id").alias("total_bookings"),
        F.count_distinct("listing_id").alias("active_listings"),
        F.sum("total_price_usd").alias("total_revenue_usd"),
        F.count("total_price_usd").alias("__priced"),
        count_where(F.col("booking_status") == "cancelled").alias("cancelled_bookings"),
    )
    return agg.select(
        "host_id", "total_bookings", "active_listings", "total_revenue_usd",
        mean_as_double("total_revenue_usd", "__priced").alias("avg_booking_value"),
        "cancelled_bookings",
        percent("cancelled_bookings", "total_bookings").cast("decimal(20,2)").alias("cancellation_rate_pct"),
    )


def host_review_metrics(reviews: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per host, over reviews whose booking is known: count and rounded exact means."""
    joined = reviews.join(enriched.select("booking_id", "host_id"), "booking_id", "inner")
    agg = joined.groupBy("host_id").agg(
        F.count("review_id").alias("total_reviews"),
        *[F.sum(c).alias(f"__s_{c}") for c in RATINGS],
        *[F.count(c).alias(f"__n_{c}") for c in RATINGS],
    )
    return agg.select(
        "host_id", "total_reviews",
        *[exact_mean(f"__s_{c}", f"__n_{c}", 2, "decimal(20,1)").cast("decimal(14,2)").alias(f"avg_{c}")
          for c in RATINGS],
    )


def performance_tier(avg_rating: str = "avg_rating", is_superhost: str = "is_superhost"):
    """Tier from the rounded mean rating; the first matching rule wins."""
    r = F.col(avg_rating)
    return classify(
        [
            ((r >= ELITE_MIN_RATING) & F.col(is_superhost).eqNullSafe(True), "Elite"),
            (r >= TOP_RATED_MIN_RATING, "Top rated"),
            (r >= GOOD_MIN_RATING, "Good"),
            (r > 0, "Needs improvement"),
        ],
        "No reviews yet",
    )


def mart_host_performance(hosts: DataFrame, enriched: DataFrame, reviews: DataFrame) -> DataFrame:
    """Host profile with booking and review metrics (0 when missing) and a performance tier."""
    zero2 = F.lit(0).cast("decimal(14,2)")
    profile = hosts.select(*HOST_PROFILE_COLUMNS)
    with_b = attach_metrics(
        profile, host_booking_metrics(enriched), "host_id",
        {
            "total_bookings": 0, "active_listings": 0,
            "total_revenue_usd": F.lit(0).cast("decimal(20,2)"), "avg_booking_value": 0.0,
            "cancelled_bookings": 0, "cancellation_rate_pct": F.lit(0).cast("decimal(20,2)"),
        },
    )
    with_r = attach_metrics(
        with_b, host_review_metrics(reviews, enriched), "host_id",
        {"total_reviews": 0, **{f"avg_{c}": zero2 for c in RATINGS}},
    )
    return with_r.select(
        *HOST_PROFILE_COLUMNS,
        F.col("total_bookings").cast("bigint").alias("total_bookings"),
        F.col("active_listings").cast("bigint").alias("active_listings"),
        F.col("total_revenue_usd").cast("decimal(20,2)").alias("total_revenue_usd"),
        "avg_booking_value",
        F.col("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
        "cancellation_rate_pct",
        F.col("total_reviews").cast("bigint").alias("total_reviews"),
        *[f"avg_{c}" for c in RATINGS],
        performance_tier().alias("performance_tier"),
    )


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _mart_sql(name: str) -> str:
    from stayflow.plans.sql_text import with_models

    return with_models(f"SELECT * FROM {name}")


MART_LISTINGS_SQL = _mart_sql("mart_listings")
MART_REVENUE_SQL = _mart_sql("mart_revenue")
MART_HOST_PERFORMANCE_SQL = _mart_sql("mart_host_performance")
