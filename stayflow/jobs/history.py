"""Jobs over listing and host history, replayed from every bronze delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.plans import snapshots
from stayflow.plans.layers import Bronze


def snap_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing history as if a snapshot had run on every delivery date."""
    return snapshots.replay_history(Bronze.at(spark, data_dir).listings, snapshots.LISTING_SNAPSHOT)


def snap_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host history as if a snapshot had run on every delivery date."""
    return snapshots.replay_history(Bronze.at(spark, data_dir).hosts, snapshots.HOST_SNAPSHOT)


def listing_price_history(spark: SparkSession, data_dir: str, listing_id: str) -> DataFrame:
    return snapshots.listing_price_history(snap_listings(spark, data_dir), listing_id)


def listings_as_of(spark: SparkSession, data_dir: str, at: str) -> DataFrame:
    """Listings as they stood at instant ``at`` (ISO text, UTC)."""
    return snapshots.listings_as_of(snap_listings(spark, data_dir), at)


def hosts_as_of(spark: SparkSession, data_dir: str, at) -> DataFrame:
    """Hosts as they stood at instant ``at`` (a timestamp column, or ISO text in the session
    time zone)."""
    return snapshots.hosts_as_of(snap_hosts(spark, data_dir), at)


def bookings_with_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = Bronze.at(spark, data_dir)
    snap = snapshots.replay_history(bronze.listings, snapshots.LISTING_SNAPSHOT)
    return snapshots.bookings_with_listing_version(bronze.current.bookings, snap)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.listing_price_changes(snap_listings(spark, data_dir))


def superhost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.superhost_changes(snap_hosts(spark, data_dir))
