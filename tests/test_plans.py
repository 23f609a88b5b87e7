"""Physical plans: no Python in the hot path, no nested-loop or cartesian joins, and
incremental runs prune bronze partitions."""

from __future__ import annotations

import tempfile

import pytest

from stayflow.jobs import history, models, quality
from stayflow.plans import intermediate
from stayflow.plans.layers import TABLE_LAYOUT, Bronze
from stayflow.sources.schemas import ENTITIES

JOBS = [
    models.mart_revenue, models.mart_listings, models.mart_host_performance, models.orphan_reviews,
    models.approx_active_listings_by_host, models.approx_distinct_guests_by_city_month,
    models.listings_by_revenue, models.superhost_comparison, models.cancellation_by_city,
    quality.quality_report, quality.quality_gate, quality.check_unique, quality.check_relationships,
    quality.redelivered_keys, quality.staging_cast_failures, quality.bronze_partition_counts,
    history.snap_listings, history.snap_hosts, history.bookings_with_listing_version,
    history.listing_price_changes, history.superhost_changes,
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_nested_loops(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} uses {word}"


def test_incremental_run_prunes_bronze_partitions(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exported = Bronze.at(spark, f"{data_root}/sf0.001")
    for ent in ENTITIES.values():
        exported.table(ent.table).write.partitionBy("ingestion_date").parquet(f"{root}/{ent.table}")
    bronze = Bronze.at(spark, root, TABLE_LAYOUT)
    stored = intermediate.int_bookings_enriched_run(bronze.up_to("2024-06-30"), None)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    plan = _plan(intermediate.int_bookings_enriched_run(bronze, stored))
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan and "(ingestion_date#" in plan
    assert "> 2024-06-30" in plan


def test_newest_delivery_limits_each_key_before_the_shuffle(spark, data_root):
    from stayflow.operators.dedup import latest_per_key

    raw = Bronze.at(spark, f"{data_root}/sf0.001").bookings
    plan = _plan(latest_per_key(raw, "booking_id"))
    before_shuffle = plan.split("Exchange hashpartitioning(booking_id", 1)[1]
    assert "WindowGroupLimit" in before_shuffle


def test_conflicting_bookings_meet_the_days_of_their_listing_once(spark, data_root):
    plan = models.conflicting_bookings(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") <= 5  # 3 plans read the counted bookings; 2 joins find who was first


def test_models_do_not_shuffle_columns_that_they_do_not_read(spark, data_root):
    plan = _plan(intermediate.int_listings_with_metrics(Bronze.at(spark, f"{data_root}/sf0.001")))
    assert "review_text" not in plan


def test_new_bookings_are_looked_up_without_all_listings_and_hosts(spark, data_root):
    bronze = Bronze.at(spark, f"{data_root}/sf0.001")
    stored = intermediate.int_bookings_enriched(bronze.up_to("2024-12-30"))
    plan = intermediate.int_bookings_enriched_run(bronze, stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2
