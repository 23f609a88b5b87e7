"""Relations published by name: live views, stored tables, repairs and comparisons of stored versions."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stayflow.jobs import published
from stayflow.plans import intermediate, reports
from stayflow.plans.staging import STAGING
from stayflow.plans.views import STAGED, staging_query
from stayflow.sources.catalog import publish_table, stored_versions
from stayflow.sources.schemas import ENTITIES
from stayflow.sources.tables import subfolders
from tests.frames import assert_same_rows, spark_rows
from tests.rows import booking, bronze, host, listing


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STAGED))
def test_views_give_the_staged_rows(spark, data_root, name, folder):
    entity = STAGED[name][0]
    path = f"{data_root}/{folder}/{entity.table}.parquet"
    view, staged = spark.sql(staging_query(name, [path])), STAGING[name](spark.read.parquet(path))
    assert view.dtypes == staged.dtypes
    assert_same_rows(spark_rows(view), spark_rows(staged), context=name)


def _copy(spark, source: str) -> str:
    """A data folder of its own, to which a test can append."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for entity in ENTITIES.values():
        spark.read.parquet(f"{source}/{entity.table}.parquet").write.parquet(f"{root}/{entity.table}.parquet")
    return root


def test_later_raw_rows_show_in_views_and_not_in_tables(spark, data_root):
    data_dir = _copy(spark, f"{data_root}/sf0.001")
    first = published.publish_layers(spark, data_dir).collect()
    assert len(first) == 11 and {(r.layer, r.kind) for r in first} == {("silver", "view"), ("silver", "table"), ("gold", "table")}
    scorecard = spark_rows(published.published_scorecard(spark))

    late = bronze(spark, listings=[listing("NEW", city="Elsewhere")], bookings=[booking("NEW", listing_id="NEW")])
    late.listings.write.mode("append").parquet(f"{data_dir}/raw_listings.parquet")
    late.bookings.write.mode("append").parquet(f"{data_dir}/raw_bookings.parquet")
    after = {r["name"]: r.row_count for r in published.published_relations(spark).collect()}
    grown = {r["name"]: after[r["name"]] - r.row_count for r in first}
    assert {n for n, more in grown.items() if more} == {"stg_listings", "stg_bookings"} and set(grown.values()) == {0, 1}
    assert_same_rows(spark_rows(published.published_scorecard(spark)), scorecard, context="scorecard")

    again = {r["name"]: r.row_count for r in published.publish_layers(spark, data_dir).collect()}
    assert again["int_bookings_enriched"] == after["int_bookings_enriched"] + 1


def test_scorecard_adds_up_to_its_marts(spark, data_root):
    data_dir = f"{data_root}/odd"
    card = published.city_scorecard(spark, data_dir).agg(F.sum("listings"), F.sum("hosts"), F.sum("total_bookings"), F.sum("total_revenue_usd")).first()
    revenue = spark.table("gold.mart_revenue").agg(F.sum("total_bookings"), F.sum("total_revenue_usd")).first()
    assert tuple(card) == (spark.table("gold.mart_listings").count(), spark.table("gold.mart_host_performance").count(), *revenue)


def test_a_table_with_other_columns_takes_over_the_name(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_table(spark.range(3), root, "silver", "made_for_a_test")
    publish_table(spark.range(5), root, "silver", "made_for_a_test")
    assert spark.table("silver.made_for_a_test").count() == 5
    publish_table(spark.range(2).select(F.lit("x").alias("name")), root, "silver", "made_for_a_test")
    assert spark.table("silver.made_for_a_test").columns == ["name"]
    assert [v.count() for v in stored_versions(spark, root, "made_for_a_test")] == [5, 2]


def test_repairs_find_moved_nulls_and_deliveries_of_one_date(spark):
    stored = intermediate.int_bookings_enriched(bronze(spark, bookings=[
        booking("SAME"), booking("OLDER", ingestion_date="2024-01-03"), booking("MOVED", check_in=None),
        booking("TIED", guest_id="G1"), booking("UNUSABLE"), booking("GONE"),
    ]))
    now = bronze(spark, bookings=[
        booking("SAME"), booking("SAME"), booking("OLDER", ingestion_date="2024-01-03"), booking("OLDER", nights="9"),
        booking("MOVED", check_in=booking("X")["check_out"], check_out=None), booking("TIED", guest_id="G1"), booking("TIED", guest_id="G2"),
        booking("UNUSABLE"), booking("UNUSABLE", listing_id=None, ingestion_date="2024-01-04"), booking("NEW"),
    ])
    unsettled = intermediate.unsettled_bookings(stored, now)
    assert {r[0] for r in unsettled.collect()} == {"MOVED", "TIED", "UNUSABLE", "NEW"}
    assert {r.booking_id for r in intermediate.outdated_bookings(stored, now, unsettled).collect()} == {"MOVED", "TIED", "NEW"}


def test_tier_changes_tell_new_hosts_and_moved_ones(spark):
    def mart(*rows):
        return spark.createDataFrame(rows, "host_id string, performance_tier string, avg_rating decimal(14,2)").withColumn("is_superhost", F.lit(True))

    before = mart(("a", "Good", D("4.10")), ("b", "Good", D("4.20")), ("gone", "Elite", D("4.90")))
    after = mart(("a", "Good", D("4.30")), ("b", "Elite", D("4.80")), ("new", "No reviews yet", D(0)))
    found = {tuple(map(str, r)) for r in reports.host_tier_changes(before, after).collect()}
    assert found == {("b", "Good", "Elite", "4.20", "4.80"), ("new", "None", "No reviews yet", "None", "0.00")}


def test_current_rows_that_several_tables_read_are_stored_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = f"{published.store_root(spark, data_dir)}/current"
    before = set(subfolders(spark, root))
    published.publish_models(spark, data_dir)
    (run,) = set(subfolders(spark, root)) - before
    assert subfolders(spark, f"{root}/{run}") == ["current_bookings", "current_hosts", "current_listings", "current_reviews"]
