"""Jobs over a folder of bronze exports: staging, current rows, keyed models and marts.

Each job takes a session and the folder holding ``raw_hosts``, ``raw_listings``,
``raw_bookings`` and ``raw_reviews`` (as ``<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators.relational import tasks_for
from stayflow.plans import booking_reports, intermediate, marts, reports, staging
from stayflow.plans.layers import Bronze


def _bronze(spark: SparkSession, data_dir: str) -> Bronze:
    return Bronze.at(spark, data_dir)


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_listings(_bronze(spark, data_dir).listings)


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_bookings(_bronze(spark, data_dir).bookings)


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_reviews(_bronze(spark, data_dir).reviews)


def stg_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_hosts(_bronze(spark, data_dir).hosts)


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).current.latest_listings


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).current.latest_bookings


def latest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).current.latest_hosts


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).current.latest_reviews


def int_bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate.int_bookings_enriched(_bronze(spark, data_dir))


def int_listings_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate.int_listings_with_metrics(_bronze(spark, data_dir))


def mart_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze(spark, data_dir)
    return marts.mart_listings(intermediate.int_listings_with_metrics(bronze), bronze.current.hosts)


def mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _bronze(spark, data_dir).current
    return marts.mart_revenue_in_full(cur.bookings, cur.listings)


def mart_host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _bronze(spark, data_dir).current
    return marts.mart_host_performance(cur.hosts, cur.bookings, cur.reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _bronze(spark, data_dir).current
    return reports.orphan_reviews(cur.reviews, cur.bookings, cur.listings)


def approx_active_listings_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_listings_by_host(_bronze(spark, data_dir).current.bookings)


def approx_distinct_guests_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_guests_by_city_month(intermediate.int_bookings_enriched(_bronze(spark, data_dir)))


def listings_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listings_by_revenue(mart_listings(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(mart_revenue(spark, data_dir))


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.superhost_comparison(mart_host_performance(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_city(mart_revenue(spark, data_dir))


def host_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_tier_summary(mart_host_performance(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_month(mart_revenue(spark, data_dir))


def cancellation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_by_city(mart_revenue(spark, data_dir))


def revenue_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_room_type(mart_revenue(spark, data_dir))


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _bronze(spark, data_dir).current
    return reports.booking_lead_time(cur.bookings, cur.listings)


def monthly_occupied_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze(spark, data_dir)
    current = bronze.current_without({"bookings": ("payment_method", "created_at")})
    return reports.monthly_occupied_nights(current.bookings, tasks_for(bronze.bookings))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _bronze(spark, data_dir).current
    return reports.revenue_reconciliation(cur.bookings, cur.listings, cur.hosts)


def conflicting_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_reports.conflicting_bookings(_bronze(spark, data_dir).current.bookings)


def guest_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_reports.guest_retention(_bronze(spark, data_dir).current.bookings)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_reports.revenue_restatements(_bronze(spark, data_dir))
