"""The revenue mart kept from streams: right after each micro-batch, and after a restart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from stayflow.plans import marts
from stayflow.session import new_workspace
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS
from stayflow.streaming import revenue
from tests.frames import assert_same_rows, spark_rows
from tests.rows import booking, bronze, host, listing

# Made-up deliveries, one list per micro-batch: each batch replaces something of an earlier one.
BATCHES = [
    {"bookings": [booking("B1"), booking("B2", listing_id="L2", total_price_usd=None), booking(None)],
     "listings": [listing("L1")]},
    {"bookings": [booking("B1", booking_status=" Cancelled", ingestion_date="2024-01-02"),
                  booking("B3", check_in="no date", booking_status=None, ingestion_date="2024-01-02")],
     "listings": [listing("L2", city="Port", ingestion_date="2024-01-02")], "hosts": [host("H1")]},
    {"listings": [listing("L1", city="Port", ingestion_date="2024-01-03")]},
    {"bookings": [booking("B1", listing_id="L2", total_price_usd="70.10", ingestion_date="2024-01-04"),
                  booking("B1", listing_id="L2", total_price_usd="170.10", ingestion_date="2024-01-04"),
                  booking("B2", listing_id="L1", ingestion_date="2023-12-31")]},
    {"bookings": [booking("B3", listing_id=None, ingestion_date="2024-01-05")],
     "listings": [listing("L2", host_id=None, ingestion_date="2024-01-05")]},
    {"listings": [listing("L2", city=None, ingestion_date="2024-01-06")]},
]


def _tagged(tables):
    return revenue.tag_deliveries({BOOKINGS.table: tables.bookings, LISTINGS.table: tables.listings,
                                   HOSTS.table: tables.hosts})


def test_mart_is_right_after_each_batch_and_a_restart(spark):
    root = new_workspace(spark, "stream-test")
    arrived = []
    for n, rows in enumerate(BATCHES):
        arrived.append(bronze(spark, **rows))
        tagged = _tagged(arrived[-1]).select(*revenue.received_columns())
        tagged.coalesce(1).write.mode("append").parquet(f"{root}/in")
        # Every batch is a run of its own, so each one but the first resumes from saved progress.
        stream = spark.readStream.schema(tagged.schema).parquet(f"{root}/in")
        revenue.start_streaming_mart_revenue(stream, f"{root}/state", {"availableNow": True}).awaitTermination()
        current = reduce(lambda a, b: a.union(b), arrived).current
        expected = spark_rows(marts.mart_revenue_in_full(current.bookings, current.listings))
        assert_same_rows(spark_rows(revenue.read_published(spark, f"{root}/state")), expected, context=f"batch {n}")


def test_a_repeated_batch_adds_nothing(spark):
    root = new_workspace(spark, "stream-test")
    facts = revenue.revenue_facts(_tagged(bronze(spark, listings=[listing("L1")], bookings=[booking("B1")])))
    changes = facts.select("kind", "id", "facts", F.lit(1).alias("sign"))
    for batch in (0, 1, 1):
        revenue.publish_changes(changes, batch, root)
    assert [r["total_bookings"] for r in revenue.read_published(spark, root).collect()] == [2]
    assert [r["total_bookings"] for r in revenue.read_published(spark, root, batch=0).collect()] == [1]


def test_a_batch_publishes_only_its_changes_until_the_next_whole_version(spark, monkeypatch):
    monkeypatch.setattr(revenue, "WHOLE_EVERY", 3)
    root = new_workspace(spark, "stream-test")
    batches = [[booking("B1"), booking("B2"), booking("B3", check_in="2024-05-01")],
               [booking("B4")], [booking("B5")], [booking("B6")], [booking("B7")]]
    for batch, bookings in enumerate(batches):
        rows = bronze(spark, listings=[] if batch else [listing("L1")], bookings=bookings)
        changes = revenue.revenue_facts(_tagged(rows)).select("kind", "id", "facts", F.lit(1).alias("sign"))
        revenue.publish_changes(changes, batch, root)
    written = [spark.read.parquet(f"{root}/listings/batch={n:012d}/*").count() for n in range(len(batches))]
    assert written == [4, 1, 1, 3, 1]  # the fourth holds the place and both months
    totals = [sum(r["total_bookings"] for r in revenue.read_published(spark, root, n).collect()) for n in range(5)]
    assert totals == [3, 4, 5, 6, 7]
