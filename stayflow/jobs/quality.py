"""Jobs for the data-quality suite and the bronze and staging audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.plans import audits, checks
from stayflow.plans.layers import Bronze


def _relations(spark: SparkSession, data_dir: str) -> checks.Relations:
    return checks.Relations.of(Bronze.at(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.not_null_report(_relations(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unique_report(_relations(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.accepted_values_report(_relations(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.relationships_report(_relations(spark, data_dir))


def assert_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assertion(_relations(spark, data_dir), "assert_positive_revenue")


def assert_checkout_after_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assertion(_relations(spark, data_dir), "assert_checkout_after_checkin")


def assert_valid_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assertion(_relations(spark, data_dir), "assert_valid_rating_range")


def assert_no_orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assertion(_relations(spark, data_dir), "assert_no_orphan_bookings")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.quality_report(_relations(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.quality_gate(checks.quality_report(_relations(spark, data_dir)))


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.bronze_partition_counts(Bronze.at(spark, data_dir))


def redelivered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.redelivered_keys(Bronze.at(spark, data_dir))


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.staging_cast_failures(Bronze.at(spark, data_dir))
