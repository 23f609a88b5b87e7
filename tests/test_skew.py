"""A hot key: one listing holds a third of all bookings and one booking is delivered
thousands of times.  Results stay exact and the heavy steps reduce each key inside every
task before the shuffle."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayflow.operators.dedup import latest_per_key
from stayflow.operators.relational import enrich
from stayflow.plans import intermediate, marts, snapshots
from stayflow.plans.layers import Bronze
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS
from tests.rows import booking, host, listing, raw


def _skewed(spark) -> Bronze:
    bookings = [booking(f"B{i:05d}", listing_id="HOT" if i % 3 == 0 else f"L{i % 50}") for i in range(3000)]
    # The same booking delivered 2000 times with growing dates; the newest is cancelled.
    bookings += [booking("B-REPEAT", listing_id="HOT", ingestion_date=f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}")
                 for i in range(2000)]
    bookings.append(booking("B-REPEAT", listing_id="HOT", booking_status="cancelled", ingestion_date="2024-12-31"))
    listings = [listing("HOT")] + [listing(f"L{i}") for i in range(50)]
    frame = spark.createDataFrame
    return Bronze(
        raw(spark, HOSTS, [host("H1")]),
        raw(spark, LISTINGS, listings).repartition(4),
        frame([tuple(b.get(c) for c in BOOKINGS.raw_columns) for b in bookings], BOOKINGS.schema).repartition(8),
        raw(spark, REVIEWS, []),
    )


def test_hot_keys_give_exact_results(spark):
    b = _skewed(spark)
    latest = latest_per_key(b.bookings, "booking_id")
    assert latest.count() == 3001
    assert latest.where("booking_id = 'B-REPEAT'").first()["booking_status"] == "cancelled"
    enriched = intermediate.int_bookings_enriched(b)
    rev = marts.mart_revenue(enriched, b.current.listings)
    assert rev.agg(F.sum("total_bookings")).first()[0] == 3001
    hosts = marts.mart_host_performance(b.current.hosts, enriched, b.current.reviews).first()
    assert (hosts["total_bookings"], hosts["active_listings"], hosts["cancelled_bookings"]) == (3001, 51, 1)
    assert hosts["total_revenue_usd"] == Decimal("300100.00")


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    b = _skewed(spark)
    plan = latest_per_key(b.bookings, "booking_id")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning(booking_id", 1)[1]
    enriched = intermediate.int_bookings_enriched(b)
    host_plan = marts.host_booking_metrics(enriched)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(distinct" in host_plan or "partial_count(" in host_plan


def _with_city(bookings, bronze):
    return enrich(bookings, bronze.current.listings, "listing_id", ["city"]).where("city = 'Town'")


def _with_version(bookings, bronze):
    rows = bookings.select(F.col("id").alias("booking_id"), "listing_id", F.lit("2024-06-01").alias("ingestion_date"), F.lit(1).alias("total_price_usd"))
    history = snapshots.replay_history(bronze.listings, snapshots.LISTING_SNAPSHOT)
    return snapshots.bookings_with_listing_version(rows, history).where("version_price_usd = '100.00'")


@pytest.mark.parametrize("join", [_with_city, _with_version])
def test_the_partition_of_a_hot_key_is_split(spark, join):
    """Lookups of current rows and of versions, with small partitions and without broadcasts."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        bookings = spark.range(30_000).select(
            F.col("id"), F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("L"), F.col("id") % 50)).alias("listing_id")
        ).repartition(8)
        joined = join(bookings, _skewed(spark))
        assert joined.count() == 30_000
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
