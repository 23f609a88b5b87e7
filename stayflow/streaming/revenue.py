"""The revenue mart kept current while bookings, listings and hosts arrive as streams.

A micro-batch never reads earlier deliveries again.  Two things are kept between batches:

* as keyed state, what each delivery of a booking or listing adds, so that a later one takes back
  what the replaced one had added (``stayflow.streaming.replacements``);
* as a table, each listing's place (city, country, room type) and its bookings' totals per
  check-in month, so that a listing that moves takes its totals along, and bookings that arrive
  before their listing count once it is there.

Each batch publishes its changes to that table, and every ``WHOLE_EVERY`` batches the whole table, so a
batch costs as much as it brings.  ``read_published`` adds the mart up from the last whole version and the
changes since then.  Folders are named after their batch: one that is repeated after a restart takes the
place of its first attempt, so nothing counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayflow.functions.parse import normalize_code
from stayflow.functions.temporal import month_key
from stayflow.plans.marts import finish_revenue, merge_revenue_partials
from stayflow.plans.staging import BOOKING_TYPES
from stayflow.sources.schemas import BOOKINGS, BY_TABLE, HOSTS, LISTINGS
from stayflow.sources.tables import finished_folders, subfolders, version_path
from stayflow.streaming.replacements import delivery_order, replacements

TABLE_TAG = "_table"
STREAMED = (BOOKINGS, LISTINGS, HOSTS)
PLACE = ["city", "country", "room_type"]
MEASURES = {
    **dict.fromkeys(["total_bookings", "confirmed_bookings", "cancelled_bookings", "completed_bookings",
                     "live_priced"], "bigint"),
    "live_revenue": "decimal(20,2)",
}
LISTINGS_TABLE = (
    "listing_id string, is_place boolean, booking_month string, " + ", ".join(f"{m} {t}" for m, t in MEASURES.items())
    + f", place struct<{', '.join(f'{c}: string' for c in PLACE)}>, batch string"
)
# Session settings for the keyed state: kept on disk, so that a batch touches only the keys that it brings.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
WHOLE_EVERY = 50  # batches from one whole version of the listings' table to the next


def received_columns() -> list[str]:
    names: list[str] = []
    for ent in STREAMED:
        names += [c for c in ent.raw_columns if c not in names]
    return [*names, TABLE_TAG]


def tag_deliveries(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One stream of raw rows from per-table streams, each row tagged with its table."""
    tagged = [df.select(*BY_TABLE[t].raw_columns).withColumn(TABLE_TAG, F.lit(t)) for t, df in streams.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def _order(entity, key: str):
    return delivery_order("ingestion_date", [c for c in entity.raw_columns if c not in (key, "ingestion_date")])


def revenue_facts(deliveries: DataFrame) -> DataFrame:
    """Tagged raw rows as deliveries of what the mart needs: a booking's share of its listing's
    totals, a listing's place.  Facts are NULL for rows that staging drops.  Hosts bring nothing,
    since no column of the mart depends on them."""
    status = normalize_code("booking_status")
    price = F.when(status != "cancelled", BOOKING_TYPES["total_price_usd"]("total_price_usd"))
    measures = {
        "total_bookings": F.lit(1),
        **{f"{s}_bookings": status.eqNullSafe(s) for s in ("confirmed", "cancelled", "completed")},
        "live_priced": price.isNotNull(),
        "live_revenue": F.coalesce(price, F.lit(0)),
    }
    is_booking = F.col(TABLE_TAG) == BOOKINGS.table
    facts = F.struct(
        "listing_id",
        F.when(is_booking, month_key(BOOKING_TYPES["check_in"]("check_in"))).alias("booking_month"),
        *[F.when(is_booking, measures[m].cast(t)).alias(m) for m, t in MEASURES.items()],
        F.when(~is_booking, F.struct(*[F.trim(c).alias(c) for c in PLACE])).alias("place"),
    )
    kept = F.when(is_booking, F.col("listing_id").isNotNull()).otherwise(F.col("host_id").isNotNull())
    return deliveries.where(F.col(TABLE_TAG).isin(BOOKINGS.table, LISTINGS.table)).select(
        F.col(TABLE_TAG).alias("kind"),
        F.when(is_booking, F.col("booking_id")).otherwise(F.col("listing_id")).alias("id"),
        F.when(is_booking, _order(BOOKINGS, "booking_id")).otherwise(_order(LISTINGS, "listing_id")).alias("delivery"),
        F.when(kept, facts).alias("facts"),
    )


def listing_changes(changes: DataFrame, batch: int) -> DataFrame:
    """Rows to add to the listings' table: signed shares of bookings, and new places of listings."""
    is_place = F.col("kind") == LISTINGS.table
    # A place that is replaced needs no row of its own: the new one comes in the same batch.
    return changes.where(F.when(is_place, F.col("sign") == 1).otherwise(F.col("facts").isNotNull())).select(
        F.when(is_place, F.col("id")).otherwise(F.col("facts.listing_id")).alias("listing_id"),
        is_place.alias("is_place"),
        F.col("facts.booking_month").alias("booking_month"),
        *[(F.col(f"facts.{m}") * F.col("sign")).cast(t).alias(m) for m, t in MEASURES.items()],
        F.col("facts.place").alias("place"),
        F.lit(f"{batch:012d}").alias("batch"),
    )


def add_changes(listings: DataFrame) -> DataFrame:
    """One row per listing and check-in month with its totals, and one per listing with its place."""
    return listings.groupBy("listing_id", "is_place", "booking_month").agg(
        *[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()],
        F.max_by("place", "batch").alias("place"),
        F.max("batch").alias("batch"),
    )


def mart_from_totals(listings: DataFrame) -> DataFrame:
    """The revenue mart from the listings' table."""
    places = listings.where("is_place AND place IS NOT NULL").select("listing_id", "place.*")
    totals = listings.where("NOT is_place AND total_bookings > 0").drop("place")
    priced = F.when(F.col("live_priced") > 0, F.col("live_revenue"))
    joined = totals.withColumn("live_revenue", priced).join(places, "listing_id")
    return finish_revenue(merge_revenue_partials(joined, [*PLACE, "booking_month"]))


def _root(state_root: str, name: str) -> str:
    return f"{state_root.rstrip('/')}/{name}"


def _published(spark: SparkSession, state_root: str, batch: int) -> DataFrame:
    """The listings' table after ``batch``: the last whole version and the changes since then."""
    folders = []
    for number in range(batch - batch % WHOLE_EVERY, batch + 1):
        folder = version_path(_root(state_root, "listings"), number)
        done = finished_folders(spark, folder)
        if not done:
            raise RuntimeError(f"the totals of batch {number} are missing under {state_root}")
        folders.append(f"{folder}/{done[0]}")  # attempts at one batch hold the same rows
    return add_changes(spark.read.schema(LISTINGS_TABLE).parquet(*folders))


def publish_changes(changes: DataFrame, batch: int, state_root: str) -> None:
    """Publish a batch's changes to the listings' table; now and then, the whole table with them."""
    rows = listing_changes(changes, batch)
    if batch > 0 and batch % WHOLE_EVERY == 0:
        rows = add_changes(_published(changes.sparkSession, state_root, batch - 1).unionByName(rows))
    rows.write.parquet(f"{version_path(_root(state_root, 'listings'), batch)}/{uuid.uuid4().hex}")


def start_streaming_mart_revenue(
    deliveries: DataFrame,
    state_root: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query over ``deliveries``: a stream of raw bookings, listings and hosts rows
    tagged with their table in ``_table`` (see ``tag_deliveries``).  Each micro-batch publishes its
    changes; started again with the same ``state_root``, the query goes on where it stopped.

    The keyed state uses the session's state store; set ``STATE_STORE`` on the session where there are
    many bookings, since Spark's default store copies its list of keys in each batch.
    """
    return (
        replacements(revenue_facts(deliveries.select(*received_columns())))
        .writeStream.queryName("streaming_mart_revenue")
        .outputMode("update")
        .option("checkpointLocation", _root(state_root, "checkpoints/revenue"))
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .foreachBatch(lambda changes, batch: publish_changes(changes, batch, state_root))
        .start()
    )


def read_published(spark: SparkSession, state_root: str, batch: int | None = None) -> DataFrame:
    """The revenue mart as it stands after the latest micro-batch, or stood after ``batch``."""
    if batch is None:
        root = _root(state_root, "listings")
        published = (f for f in reversed(subfolders(spark, root)) if finished_folders(spark, f"{root}/{f}"))
        latest = next(published, None)
        if latest is None:
            raise RuntimeError("no batch has been published yet")
        batch = int(latest.removeprefix("batch="))
    return mart_from_totals(_published(spark, state_root, batch))
