"""Keyed intermediate models, built in full or merged incrementally.

``int_bookings_enriched``: each booking with its listing's city, neighbourhood, room
type and price and its host's name and superhost flag, looked up by the booking's own
``host_id``.  Attributes are frozen at load time: a stored row changes only when its
booking is delivered again.

``int_listings_with_metrics``: each listing with booking metrics over non-cancelled
bookings and review metrics.  Metrics are aggregated per listing before the join, which
both keeps the join one-to-one and lets the aggregate combine map-side, so a listing
with a tenth of all bookings costs one partial row per input partition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.numeric import mean_as_double
from stayflow.functions.parse import normalize_code
from stayflow.functions.temporal import stamp
from stayflow.operators.dedup import latest_per_key
from stayflow.operators.incremental import FEW_KEYS, changed_keys, high_water_mark, merge_upsert
from stayflow.operators.relational import attach_metrics, enrich
from stayflow.plans.layers import Bronze, Current
from stayflow.plans.staging import BOOKING_TYPES, stg_bookings, stg_listings

ENRICHED_COLUMNS = [
    "booking_id", "listing_id", "guest_id", "host_id", "host_name", "is_superhost", "city",
    "neighbourhood", "room_type", "listing_price_usd", "check_in", "check_out", "nights",
    "total_price_usd", "booking_status", "payment_method", "ingestion_date",
]
LISTING_METRIC_COLUMNS = [
    "listing_id", "host_id", "neighbourhood", "city", "country", "room_type", "price_usd",
    "min_nights", "max_nights", "availability_365", "total_bookings", "total_revenue_usd",
    "avg_booking_value", "total_reviews", "avg_rating", "avg_cleanliness", "avg_communication",
    "avg_location", "avg_value", "ingestion_date",
]


def enrich_bookings(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Staged bookings with listing and host attributes (left lookups; bookings never drop)."""
    with_listing = enrich(
        bookings, listings, "listing_id",
        {"city": "city", "neighbourhood": "neighbourhood", "room_type": "room_type", "price_usd": "listing_price_usd"},
    )
    with_host = enrich(with_listing, hosts, "host_id", ["host_name", "is_superhost"])
    return with_host.select(*ENRICHED_COLUMNS)


def int_bookings_enriched(bronze: Bronze) -> DataFrame:
    """Full build: one row per current booking."""
    cur = bronze.for_models
    return enrich_bookings(cur.bookings, cur.listings, cur.hosts)


def _current_for(bookings: DataFrame, source: DataFrame, bronze: Bronze) -> Current:
    """Current rows for the lookups of a few bookings, which come from ``source``.

    Only deliveries of the listings and hosts that they name are compared, so the others are not
    shuffled.  Many bookings name nearly all of them.
    """
    if source.count() > FEW_KEYS:
        return bronze.for_models

    def named(dim: DataFrame, key: str) -> DataFrame:
        return dim.join(F.broadcast(bookings.select(key)), key, "left_semi").select(*dim.columns)

    return replace(bronze, listings=named(bronze.listings, "listing_id"), hosts=named(bronze.hosts, "host_id")).for_models


def new_bookings_enriched(bronze: Bronze, mark, current: Current | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The rows that an incremental run upserts, and their keys from before the lookups.

    These are the bookings delivered strictly after ``mark``, the newest delivery of each, with the
    attributes of all current listings and hosts.  Without a mark they are all bookings (and no keys).
    """
    if mark is None:
        cur = current or bronze.for_models
        return enrich_bookings(cur.bookings, cur.listings, cur.hosts), None
    raw = bronze.bookings.where(F.col("ingestion_date") > mark.isoformat())
    fresh = stg_bookings(latest_per_key(raw, "booking_id"))
    cur = current or _current_for(fresh, raw, bronze)
    return enrich_bookings(fresh, cur.listings, cur.hosts), changed_keys(raw, fresh, "booking_id")


def int_bookings_enriched_run(
    bronze: Bronze, target: DataFrame | None, current: Current | None = None, loaded_at=None
) -> DataFrame:
    """One incremental run against the stored table ``target`` (None on the first run).

    Loads bookings delivered strictly after the stored mark, keeps the newest delivery
    of each, enriches them against all current listings and hosts, and upserts by
    ``booking_id``.  Returns the whole new table.  ``current`` may pass current rows
    already stored for this run; with ``loaded_at`` the loaded rows are stamped
    ``_loaded_at`` (rows not reloaded keep their stamp).
    """
    updates, keys = new_bookings_enriched(bronze, high_water_mark(target, "ingestion_date"), current)
    if loaded_at is not None:
        updates = stamp(updates, loaded_at)
    return merge_upsert(target, updates, "booking_id", keys)


# What an enriched booking takes from the booking itself, besides its id.
BOOKING_COLUMNS = [
    "listing_id", "guest_id", "host_id", "check_in", "check_out", "nights", "total_price_usd", "booking_status",
    "payment_method", "ingestion_date",
]


def unsettled_bookings(stored: DataFrame, bronze: Bronze) -> DataFrame:
    """Ids of all bookings that may be outdated, found without shuffling whole rows.

    Deliveries and stored rows meet as an id, a date and two hashes.  A booking is settled if one of its
    deliveries has the stored values and every other one has them too or is older.
    """
    columns = [part for c in BOOKING_COLUMNS for part in (F.col(c), F.isnull(c))]  # hashes skip nulls
    digest = F.struct("ingestion_date", F.xxhash64(*columns), F.hash(*columns))
    typed = {c: parse(c) for c, parse in BOOKING_TYPES.items() if c in BOOKING_COLUMNS and c != "ingestion_date"}
    typed |= {c: normalize_code(c) for c in ("booking_status", "payment_method")}
    new = bronze.bookings.where(F.col("booking_id").isNotNull()).withColumns(typed).select("booking_id", digest.alias("_new"))
    old = stored.withColumn("ingestion_date", F.col("ingestion_date").cast("string")).select("booking_id", digest.alias("_old"))
    same = F.col("_new").eqNullSafe(F.col("_old"))
    older = F.coalesce(F.col("_new.ingestion_date") < F.col("_old.ingestion_date"), F.lit(False))
    met = new.join(old, "booking_id", "left").groupBy("booking_id").agg(F.max(same).alias("_found"), F.min(same | older).alias("_settled"))
    return met.where(~F.col("_found") | ~F.col("_settled")).select("booking_id")


def outdated_bookings(stored: DataFrame, bronze: Bronze, unsettled: DataFrame) -> DataFrame:
    """Current bookings that the stored table lacks or holds with other values (nulls are equal).

    Only the ``unsettled`` ones are compared.  Adds ``action`` (``inserted`` or ``replaced``) and
    ``stored_ingestion_date``.  An incremental run finds new rows by their date alone, so it misses what
    arrives late; a comparison of values does not.
    """
    keys = changed_keys(unsettled, unsettled, "booking_id")
    bookings = replace(bronze, bookings=bronze.bookings.join(keys, "booking_id", "left_semi")).current.bookings
    own = F.struct(*BOOKING_COLUMNS)
    old = stored.join(keys, "booking_id", "left_semi").select(F.col("booking_id").alias("_id"), own.alias("_old"))
    joined = bookings.join(old, bookings["booking_id"] == old["_id"], "left").where(~own.eqNullSafe(F.col("_old")))
    return joined.select(
        *bookings.columns, F.when(F.col("_id").isNull(), "inserted").otherwise("replaced").alias("action"),
        F.col("_old.ingestion_date").alias("stored_ingestion_date"),
    )


def repair_bookings(stored: DataFrame, outdated: DataFrame, bronze: Bronze, loaded_at=None) -> DataFrame:
    """The stored table with the outdated bookings enriched anew; other rows keep what they hold."""
    named = _current_for(outdated, outdated, bronze)
    updates = enrich_bookings(outdated, named.listings, named.hosts)
    if loaded_at is not None:
        updates = stamp(updates, loaded_at)
    return merge_upsert(stored, updates, "booking_id", changed_keys(outdated, outdated, "booking_id"))


def booking_metrics(bookings: DataFrame) -> DataFrame:
    """Per listing, over bookings with a non-NULL status other than cancelled."""
    live = bookings.where(F.col("booking_status") != "cancelled")
    return live.groupBy("listing_id").agg(
        F.count("booking_id").alias("total_bookings"),
        F.sum("total_price_usd").alias("total_revenue_usd"),
        F.count("total_price_usd").alias("__priced"),
    ).select(
        "listing_id", "total_bookings", "total_revenue_usd",
        mean_as_double("total_revenue_usd", "__priced").alias("avg_booking_value"),
    )


def review_metrics(reviews: DataFrame) -> DataFrame:
    """Per listing: review count and exact means of the five ratings."""
    names = ["rating", "cleanliness", "communication", "location", "value"]
    agg = reviews.groupBy("listing_id").agg(
        F.count("review_id").alias("total_reviews"),
        *[F.sum(c).alias(f"__s_{c}") for c in names],
        *[F.count(c).alias(f"__n_{c}") for c in names],
    )
    return agg.select(
        "listing_id", "total_reviews",
        *[mean_as_double(f"__s_{c}", f"__n_{c}").alias(f"avg_{c}") for c in names],
    )


def listings_with_metrics(listings: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach booking and review metrics; missing metrics are 0, a missing mean rating
    falls back to the listing's own rating."""
    base = listings.select(
        "listing_id", "host_id", "neighbourhood", "city", "country", "room_type", "price_usd",
        "min_nights", "max_nights", "availability_365", "rating", "ingestion_date",
    )
    with_b = attach_metrics(
        base, booking_metrics(bookings), "listing_id",
        {"total_bookings": 0, "total_revenue_usd": F.lit(0).cast("decimal(20,2)"), "avg_booking_value": 0.0},
    )
    with_r = attach_metrics(
        with_b, review_metrics(reviews), "listing_id",
        {
            "total_reviews": 0,
            "avg_rating": F.col("rating").cast("double"),
            "avg_cleanliness": 0.0,
            "avg_communication": 0.0,
            "avg_location": 0.0,
            "avg_value": 0.0,
        },
    )
    return with_r.select(
        *[F.col(c).cast("bigint").alias(c) if c in ("total_bookings", "total_reviews") else F.col(c)
          for c in LISTING_METRIC_COLUMNS]
    )


def int_listings_with_metrics(bronze: Bronze) -> DataFrame:
    """Full build: one row per current listing."""
    cur = bronze.for_models
    return listings_with_metrics(cur.listings, cur.bookings, cur.reviews)


def int_listings_with_metrics_run(
    bronze: Bronze, target: DataFrame | None, current: Current | None = None, loaded_at=None
) -> DataFrame:
    """One incremental run: refresh listings delivered after the stored mark and upsert them.

    Metrics of refreshed listings are computed over all current bookings and reviews, but
    only for those listings: facts are semi-joined to the refreshed keys before the
    aggregate.  Listings not refreshed keep their stored metrics.
    """
    mark = high_water_mark(target, "ingestion_date")
    cur = current or bronze.for_models
    if mark is None:  # every listing is refreshed
        keys = None
        updates = listings_with_metrics(cur.listings, cur.bookings, cur.reviews)
    else:
        raw = bronze.listings.where(F.col("ingestion_date") > mark.isoformat())
        fresh = stg_listings(latest_per_key(raw, "listing_id"))
        keys = changed_keys(raw, fresh, "listing_id")
        bookings = cur.bookings.join(keys, "listing_id", "left_semi")
        reviews = cur.reviews.join(keys, "listing_id", "left_semi")
        updates = listings_with_metrics(fresh, bookings, reviews)
    if loaded_at is not None:
        updates = stamp(updates, loaded_at)
    return merge_upsert(target, updates, "listing_id", keys)


# DuckDB reference SQL: full builds, and a first run on deliveries up to a cut-off date
# followed by an incremental run on everything.
INCREMENTAL_CUT = "2024-09-30"


def _full_sql(model: str) -> str:
    from stayflow.plans.sql_text import rental_ctes

    return f"WITH {rental_ctes()}\nSELECT * FROM {model}"


def _incremental_sql(model: str) -> str:
    from stayflow.plans.sql_text import (
        ENRICHED_SELECT,
        LISTING_METRICS_SELECT,
        latest,
        rental_ctes,
        staged_bookings,
        staged_listings,
    )
    from stayflow.sources.schemas import BOOKINGS, LISTINGS

    ent, key = (BOOKINGS, "booking_id") if model == "int_bookings_enriched" else (LISTINGS, "listing_id")
    after_mark = (
        f"(SELECT * FROM {ent.table} WHERE ingestion_date > coalesce((SELECT strftime(max(ingestion_date), "
        f"'%Y-%m-%d') FROM {model}_first), ''))"
    )
    fresh_latest = f"({latest(after_mark, key, ent.raw_columns)})"
    if model == "int_bookings_enriched":
        fresh = staged_bookings(fresh_latest)
        updates = ENRICHED_SELECT.format(bookings="fresh", listings="cur_listings", hosts="cur_hosts")
    else:
        fresh = staged_listings(fresh_latest)
        updates = LISTING_METRICS_SELECT.format(listings="fresh", bookings="cur_bookings", reviews="cur_reviews")
    return (
        f"WITH {rental_ctes()},\n{rental_ctes('_first', INCREMENTAL_CUT)},\n"
        f"fresh AS ({fresh}),\nupdates AS ({updates})\n"
        f"SELECT * FROM {model}_first WHERE {key} NOT IN (SELECT {key} FROM updates)\n"
        f"UNION ALL SELECT * FROM updates"
    )


INT_BOOKINGS_ENRICHED_SQL = _full_sql("int_bookings_enriched")
INT_LISTINGS_WITH_METRICS_SQL = _full_sql("int_listings_with_metrics")
INT_BOOKINGS_ENRICHED_INCREMENTAL_SQL = _incremental_sql("int_bookings_enriched")
INT_LISTINGS_WITH_METRICS_INCREMENTAL_SQL = _incremental_sql("int_listings_with_metrics")
