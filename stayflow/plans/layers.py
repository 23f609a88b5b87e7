"""The four bronze tables together, and their current (newest delivery per key) staged form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators.dedup import latest_per_key
from stayflow.plans.staging import stg_bookings, stg_hosts, stg_listings, stg_reviews
from stayflow.sources.landing import read_bronze
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS
from stayflow.sources.tables import path_exists, read_raw

# Where each bronze table lives under a root folder.  Exported single files use
# "{table}.parquet"; the pipeline's own partitioned bronze uses "{table}".
EXPORT_LAYOUT = "{table}.parquet"
TABLE_LAYOUT = "{table}"

# Columns that no keyed model or mart reads; all that these do read stand before them.
UNREAD = {"listings": ("review_count", "created_at"), "bookings": ("created_at",), "reviews": ("review_text", "reviewed_at")}


@dataclass(frozen=True)
class Bronze:
    """Raw hosts, listings, bookings and reviews, every column as delivered text."""

    hosts: DataFrame
    listings: DataFrame
    bookings: DataFrame
    reviews: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, root: str, layout: str = EXPORT_LAYOUT) -> Bronze:
        root = root.rstrip("/")
        return cls(
            hosts=read_raw(spark, f"{root}/{layout.format(table=HOSTS.table)}", HOSTS),
            listings=read_raw(spark, f"{root}/{layout.format(table=LISTINGS.table)}", LISTINGS),
            bookings=read_raw(spark, f"{root}/{layout.format(table=BOOKINGS.table)}", BOOKINGS),
            reviews=read_raw(spark, f"{root}/{layout.format(table=REVIEWS.table)}", REVIEWS),
        )

    @classmethod
    def loads(cls, spark: SparkSession, root: str) -> Bronze:
        """The pipeline's own bronze tables under ``root`` (``<root>/<table>``); a table
        not loaded yet is empty."""
        root = root.rstrip("/")

        def table(ent) -> DataFrame:
            path = f"{root}/{ent.table}"
            if path_exists(spark, path):
                return read_bronze(spark, path, ent).select(*ent.raw_columns)
            return spark.createDataFrame([], ent.schema)

        return cls(table(HOSTS), table(LISTINGS), table(BOOKINGS), table(REVIEWS))

    def union(self, other: Bronze | None) -> Bronze:
        """These rows together with ``other``'s (for example an archive plus new loads)."""
        if other is None:
            return self
        return Bronze(
            self.hosts.unionByName(other.hosts),
            self.listings.unionByName(other.listings),
            self.bookings.unionByName(other.bookings),
            self.reviews.unionByName(other.reviews),
        )

    def table(self, name: str) -> DataFrame:
        return {"raw_hosts": self.hosts, "raw_listings": self.listings,
                "raw_bookings": self.bookings, "raw_reviews": self.reviews}[name]

    def up_to(self, last_date: str) -> Bronze:
        """Only deliveries with ``ingestion_date <= last_date`` (ISO text)."""
        def cut(df: DataFrame) -> DataFrame:
            return df.where(df["ingestion_date"] <= last_date)

        return Bronze(cut(self.hosts), cut(self.listings), cut(self.bookings), cut(self.reviews))

    @cached_property
    def current(self) -> Current:
        return Current(self)

    @cached_property
    def for_models(self) -> Current:
        """Current rows without the columns that no keyed model or mart reads."""
        return self.current_without(UNREAD)

    def current_without(self, unread: Mapping[str, Sequence[str]]) -> Current:
        """Current rows without ``unread``, the last columns of each table named.

        Deliveries of one date are compared column by column.  The last columns only decide between
        rows that are equal in all others, so they need not be shuffled to find the same values.
        """
        short = {
            name: getattr(self, name).withColumns({c: F.lit(None).cast("string") for c in columns})
            for name, columns in unread.items()
        }
        current = Current(replace(self, **short))
        for name, columns in unread.items():
            current.__dict__[name] = getattr(current, name).drop(*columns)
        return current


class Current:
    """Newest delivery per key, then staged: the input of every keyed model and mart."""

    def __init__(self, bronze: Bronze):
        self.bronze = bronze

    def materialize(self, spark: SparkSession, path_of, names=("hosts", "listings", "bookings", "reviews")) -> Current:
        """Write the staged current tables once (``path_of(name)`` gives each folder) and
        use the stored copies from then on, so a run deduplicates bronze once instead of in
        every model that reads current rows; writing also cuts their lineage."""
        stored = Current(self.bronze)
        stored.__dict__.update(self.__dict__)
        for name in names:
            path = path_of(f"current_{name}")
            getattr(self, name).write.mode("overwrite").option("compression", "zstd").parquet(path)
            stored.__dict__[name] = spark.read.parquet(path)
        return stored

    @cached_property
    def latest_hosts(self) -> DataFrame:
        return latest_per_key(self.bronze.hosts, HOSTS.key)

    @cached_property
    def latest_listings(self) -> DataFrame:
        return latest_per_key(self.bronze.listings, LISTINGS.key)

    @cached_property
    def latest_bookings(self) -> DataFrame:
        return latest_per_key(self.bronze.bookings, BOOKINGS.key)

    @cached_property
    def latest_reviews(self) -> DataFrame:
        return latest_per_key(self.bronze.reviews, REVIEWS.key)

    @cached_property
    def hosts(self) -> DataFrame:
        return stg_hosts(self.latest_hosts)

    @cached_property
    def listings(self) -> DataFrame:
        return stg_listings(self.latest_listings)

    @cached_property
    def bookings(self) -> DataFrame:
        return stg_bookings(self.latest_bookings)

    @cached_property
    def reviews(self) -> DataFrame:
        return stg_reviews(self.latest_reviews)


# DuckDB reference SQL: newest delivery per key.
def _latest_sql(name: str) -> str:
    from stayflow.plans.sql_text import rental_ctes

    return f"WITH {rental_ctes()}\nSELECT * FROM latest_{name}"


LATEST_LISTINGS_SQL = _latest_sql("listings")
LATEST_BOOKINGS_SQL = _latest_sql("bookings")
LATEST_HOSTS_SQL = _latest_sql("hosts")
LATEST_REVIEWS_SQL = _latest_sql("reviews")
