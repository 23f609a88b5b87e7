"""Operators on small tables: history, merges, marks and the landing CSV reader."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from stayflow.plans import intermediate, snapshots
from stayflow.plans.layers import Bronze
from stayflow.sources.landing import (
    load_records,
    malformed_records,
    read_bronze,
    read_landing,
    read_quarantine,
    to_bronze_rows,
)
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS
from tests.frames import assert_same_rows, spark_rows
from tests.rows import booking, bronze, listing, raw


def _replay_step_by_step(spark, rows, spec):
    """Apply one snapshot run per delivery date, in order, keeping the history between runs."""
    history = None
    for d in sorted({r["ingestion_date"] for r in rows}):
        history = snapshots.snapshot_run(history, raw(spark, LISTINGS, rows), spec, d)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_history_replay_equals_run_by_run(spark):
    rows = [
        listing("L1", price_usd="100", ingestion_date="2024-01-01"),
        listing("L1", price_usd="100.00", ingestion_date="2024-01-02"),
        listing("L1", price_usd="100.00", city="Else", ingestion_date="2024-01-03"),
        listing("L1", price_usd=None, ingestion_date="2024-01-05"),
        listing("L1", price_usd=None, ingestion_date="2024-01-06"),
        listing("L2", room_type="Private room", ingestion_date="2024-01-02"),
        listing("L2", room_type="Private room", ingestion_date="2024-01-02"),
        listing("L2", room_type="Shared room", rating="4.00", ingestion_date="2024-01-04"),
        listing("L3", availability_365="5", ingestion_date="2024-01-06"),
    ]
    spec = snapshots.LISTING_SNAPSHOT
    stepwise = _replay_step_by_step(spark, rows, spec)
    replay = snapshots.replay_history(raw(spark, LISTINGS, rows), spec)
    assert_same_rows(spark_rows(replay.select(*stepwise.columns)), spark_rows(stepwise), context="history")
    l1 = replay.where("listing_id = 'L1'").orderBy("dbt_valid_from").collect()
    assert [r["price_usd"] for r in l1] == ["100", "100.00", None]
    assert l1[1]["city"] == "Town"  # the untracked city change opened no version
    assert snapshots.history_invariants(replay, "listing_id").count() == 0


def test_rerunning_a_snapshot_date_changes_nothing(spark):
    rows = [listing("L1", price_usd="1", ingestion_date="2024-01-01"),
            listing("L1", price_usd="2", ingestion_date="2024-01-02")]
    spec = snapshots.LISTING_SNAPSHOT
    once = _replay_step_by_step(spark, rows, spec)
    again = snapshots.snapshot_run(once, raw(spark, LISTINGS, rows), spec, "2024-01-02")
    assert_same_rows(spark_rows(again), spark_rows(once), context="rerun")


def test_late_rows_enter_history_on_the_day_they_are_seen(spark):
    rows = [listing("L1", price_usd="1", ingestion_date="2024-01-01"),
            listing("L1", price_usd="2", ingestion_date="2024-01-02")]
    df = raw(spark, LISTINGS, rows).withColumn(
        "seen", F.when(F.col("price_usd") == "2", F.lit("2024-01-05")).otherwise(F.col("ingestion_date")).cast("date")
    )
    got = snapshots.replay_history(df, snapshots.LISTING_SNAPSHOT, F.col("seen")).orderBy("dbt_valid_from").collect()
    assert [(r["price_usd"], str(r["dbt_valid_from"])[:10]) for r in got] == [("1", "2024-01-01"), ("2", "2024-01-05")]


def test_incremental_bookings_keep_frozen_attributes_and_take_status_changes(spark):
    first = bronze(spark, listings=[listing("L1", city="Old")], bookings=[booking("B1", booking_status="confirmed")])
    stored = intermediate.int_bookings_enriched_run(first, None)
    later = bronze(
        spark,
        listings=[listing("L1", city="Old"), listing("L1", city="New", ingestion_date="2024-02-01")],
        bookings=[booking("B1", booking_status="confirmed"),
                  booking("B1", booking_status="cancelled", ingestion_date="2024-01-05"),
                  booking("B2", ingestion_date="2024-01-05"),
                  booking("B0", ingestion_date="2023-12-31")],
    )
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    after = {r["booking_id"]: r for r in intermediate.int_bookings_enriched_run(later, stored).collect()}
    assert set(after) == {"B1", "B2"}  # B0 is dated before the mark and never loads
    assert after["B1"]["booking_status"] == "cancelled" and after["B1"]["city"] == "New"
    again = intermediate.int_bookings_enriched_run(later, spark.createDataFrame(list(after.values()), stored.schema))
    assert sorted(spark_rows(again)) == sorted(spark_rows(spark.createDataFrame(list(after.values()), stored.schema)))


def test_listing_metrics_stay_stale_until_the_listing_is_delivered_again(spark):
    day1 = bronze(spark, listings=[listing("L1")])
    stored = intermediate.int_listings_with_metrics_run(day1, None)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    day2 = bronze(spark, listings=[listing("L1")], bookings=[booking("B1", ingestion_date="2024-01-02")])
    assert intermediate.int_listings_with_metrics_run(day2, stored).first()["total_bookings"] == 0
    assert intermediate.int_listings_with_metrics(day2).first()["total_bookings"] == 1


def test_landing_reader_quoting_blank_lines_and_bad_records(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "bookings", "ingestion_date=2025-01-02")
    os.makedirs(folder)
    header = ",".join(BOOKINGS.columns)
    lines = [
        header,
        'B1,L1,G1,H1,2025-01-03,2025-01-05,2,"1,250.00","",card,2025-01-01',
        "",
        'B2,L1,G1,H1,2025-01-03,2025-01-05,2,10.00,,card,2025-01-01',
        'B3,"L1',
        'x",G1',
        ',L2,G2,H2,2025-01-03,2025-01-04,1,5.00,pending,"say ""hi""",2025-01-01',
        "B5,L1,G1,H1,2025-01-03,2025-01-05,2,10.00,confirmed,card,2025-01-01,extra",
    ]
    with open(os.path.join(folder, "part.csv"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    records = read_landing(spark, os.path.join(root, "bookings"), "bookings")
    good = {r["_record_no"]: r for r in to_bronze_rows(records, BOOKINGS, "t").collect()}
    assert sorted(good) == [1, 2, 4]
    assert good[1]["total_price_usd"] == "1,250.00" and good[1]["booking_status"] == ""
    assert good[2]["booking_status"] is None
    assert good[4]["booking_id"] is None and good[4]["payment_method"] == 'say "hi"'
    assert good[1]["ingestion_date"] == "2025-01-02"
    bad = sorted((r["record_no"], r["field_count"], r["expected_fields"]) for r in malformed_records(records).collect())
    assert bad == [(3, 3, 11), (5, 12, 11)]


def test_batch_by_batch_enrichment_equals_a_full_build(spark, data_root):
    """With listings and hosts fixed, merging bookings run by run gives the full build."""
    full = Bronze.at(spark, f"{data_root}/sf0.001")
    static = Bronze(full.hosts, full.listings, full.bookings.limit(0), full.reviews)
    stored = None
    for cut in ("2024-03-31", "2024-08-31", "9999-12-31"):
        bronze = Bronze(static.hosts, static.listings, full.bookings.where(F.col("ingestion_date") <= cut), static.reviews)
        merged = intermediate.int_bookings_enriched_run(bronze, stored)
        stored = spark.createDataFrame(merged.collect(), merged.schema)
    expected = intermediate.int_bookings_enriched(full)
    assert_same_rows(spark_rows(stored), spark_rows(expected), context="batch by batch")


def test_repeating_a_load_replaces_it(spark):
    """A retried load (same load id, as a re-run micro-batch) leaves bronze as one load."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "landing", "hosts", "ingestion_date=2025-01-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "h.csv"), "w", newline="") as f:
        f.write(",".join(HOSTS.columns) + "\nH1,ann,a@x,2020-01-01,Town,Land,true,1,90,80,true\nH2,short\n")
    records = read_landing(spark, os.path.join(root, "landing", "hosts"), "hosts")
    bronze_dir, quarantine_dir = os.path.join(root, "bronze"), os.path.join(root, "quarantine")
    for _ in range(2):
        load_records(records, HOSTS, bronze_dir, quarantine_dir, "load-1")
    load_records(records, HOSTS, bronze_dir, quarantine_dir, "load-2")
    loaded = read_bronze(spark, bronze_dir, "hosts")
    assert sorted((r["_load_id"], r["host_id"]) for r in loaded.collect()) == [("load-1", "H1"), ("load-2", "H1")]
    assert read_quarantine(spark, quarantine_dir).count() == 2


def test_repeated_snapshot_runs_never_corrupt_history(spark):
    first = [listing("L1", price_usd="100", ingestion_date="2024-01-01"), listing("L2", ingestion_date="2024-01-01")]
    rows = [*first, listing("L1", price_usd="120", ingestion_date="2024-01-02")]
    spec = snapshots.LISTING_SNAPSHOT
    history = _replay_step_by_step(spark, rows, spec)
    before = spark_rows(history)
    # An earlier date again: later changes exist, so nothing moves.
    assert_same_rows(spark_rows(snapshots.snapshot_run(history, raw(spark, LISTINGS, rows), spec, "2024-01-01")), before)
    # The latest date again with a newer price: as if it had run once, with that price.
    more = [*rows, listing("L1", price_usd="130", ingestion_date="2024-01-02"), listing("L3", ingestion_date="2024-01-02")]
    again = snapshots.snapshot_run(history, raw(spark, LISTINGS, more), spec, "2024-01-02")
    assert_same_rows(spark_rows(again), spark_rows(_replay_step_by_step(spark, more, spec)))
    # The latest date again after the change was taken back: the first version is open again.
    undone = snapshots.snapshot_run(history, raw(spark, LISTINGS, first), spec, "2024-01-02")
    assert_same_rows(spark_rows(undone), spark_rows(_replay_step_by_step(spark, first, spec)))


def test_landing_files_are_read_by_their_own_header(spark, tmp_path):
    """Made-up files with fewer and more columns than the entity has."""
    names = ["listing_id", *(f"c{i}" for i in range(30))]
    width = len(LISTINGS.columns)
    for change in (-1, 0, 1):
        folder = tmp_path / "listings" / "ingestion_date=2025-01-01"
        folder.mkdir(parents=True, exist_ok=True)
        rows = [names[: width + change], *(["x"] * (width + change + extra) for extra in (0, -1, 1))]
        (folder / f"{change}.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    found = read_landing(spark, str(tmp_path / "listings"), LISTINGS).orderBy("file_path", "record_no").collect()
    assert len(found) == 9
    for r in found:
        own = width + int(r.file_path.rsplit("/", 1)[1].removesuffix(".csv"))
        assert (r.expected_fields, r.field_count) == (own, own + (0, -1, 1)[r.record_no - 1])
        assert r.malformed == (r.record_no > 1)


def test_an_upsert_leaves_the_stored_table_where_it_is(spark):
    first = bronze(spark, listings=[listing("L1")], bookings=[booking("B1"), booking("B2")])
    stored = spark.createDataFrame(intermediate.int_bookings_enriched(first).collect(), intermediate.int_bookings_enriched(first).schema)
    later = first.union(bronze(spark, bookings=[booking("B2", nights="3", ingestion_date="2024-01-02"), booking("B3", ingestion_date="2024-01-02")]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if Spark took the new rows for many
    try:
        merged = intermediate.int_bookings_enriched_run(later, stored)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.booking_id, r.nights) for r in merged.collect()) == [("B1", 2), ("B2", 3), ("B3", 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
