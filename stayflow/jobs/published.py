"""Jobs that store what they build, publish it by name and return what is read back.

Tables live under the shared folder that the cluster names in ``spark.checkpoint.dir``, in one
folder for each data folder, so the next run finds and replaces them.  The functions in
``stayflow.jobs.models`` and ``stayflow.jobs.history`` build the same rows without storing them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from functools import reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.jobs import models
from stayflow.plans import checks, intermediate, marts, reports, snapshots
from stayflow.plans.layers import EXPORT_LAYOUT, Bronze
from stayflow.plans.views import STAGED, staging_query
from stayflow.session import ensure_shared_root
from stayflow.sources.catalog import publish_table, publish_view, stored_versions
from stayflow.sources.schemas import ENTITIES

MODELS = {
    "int_bookings_enriched": "silver", "int_listings_with_metrics": "silver", "snap_listings": "silver", "snap_hosts": "silver",
    "mart_listings": "gold", "mart_revenue": "gold", "mart_host_performance": "gold",
}

# What each stored model reads.  Inputs stand before the models that read them.
INPUTS = {
    "int_bookings_enriched": ("stg_bookings", "stg_listings", "stg_hosts"),
    "int_listings_with_metrics": ("stg_listings", "stg_bookings", "stg_reviews"),
    "mart_listings": ("int_listings_with_metrics", "stg_hosts"),
    "mart_revenue": ("int_bookings_enriched", "stg_listings"),
    "mart_host_performance": ("stg_hosts", "int_bookings_enriched", "stg_reviews"),
}


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Where the tables built from a data folder are stored."""
    return f"{ensure_shared_root(spark)}/stayflow/published/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _store(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return publish_table(df, store_root(spark, data_dir), MODELS[name], name)


def int_bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bookings, stored as the table that later runs merge into."""
    return _store(spark, data_dir, "int_bookings_enriched", models.int_bookings_enriched(spark, data_dir))


def int_listings_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with metrics, stored as the table that later runs merge into."""
    return _store(spark, data_dir, "int_listings_with_metrics", models.int_listings_with_metrics(spark, data_dir))


def mart_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "mart_listings", models.mart_listings(spark, data_dir))


def mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "mart_revenue", models.mart_revenue(spark, data_dir))


def mart_host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "mart_host_performance", models.mart_host_performance(spark, data_dir))


def _history(spark: SparkSession, data_dir: str, name: str, spec: snapshots.SnapshotSpec) -> DataFrame:
    """History stored between runs: one that replays all deliveries but those of the last date, then
    a snapshot at the last date on top of what the first one stored."""
    bronze = Bronze.at(spark, data_dir)
    raw = bronze.listings if spec is snapshots.LISTING_SNAPSHOT else bronze.hosts
    last = raw.agg(F.max("ingestion_date")).first()[0]
    earlier = raw if last is None else raw.where(F.col("ingestion_date") < last)
    stored = _store(spark, data_dir, name, snapshots.replay_history(earlier, spec))
    return stored if last is None else _store(spark, data_dir, name, snapshots.snapshot_run(stored, raw, spec, last))


def snap_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "snap_listings", snapshots.LISTING_SNAPSHOT)


def snap_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "snap_hosts", snapshots.HOST_SNAPSHOT)


def _publish_models(spark: SparkSession, data_dir: str, names: Collection[str] = tuple(INPUTS)) -> dict[str, DataFrame]:
    """Store and publish tables in an order in which each finds its inputs; tables not named are read as stored."""
    root = store_root(spark, data_dir)
    # Current rows that several of the tables are built from are stored once.
    reads = Counter(i.removeprefix("stg_") for name in INPUTS if name in names for i in INPUTS[name])
    shared = [entity for entity in ENTITIES if reads[entity] > 1]
    folder = f"{root}/current/{uuid4().hex}"
    cur = Bronze.at(spark, data_dir).for_models.materialize(spark, lambda name: f"{folder}/{name}", shared)
    done: dict[str, DataFrame] = {}
    builds = {
        "int_bookings_enriched": lambda: intermediate.enrich_bookings(cur.bookings, cur.listings, cur.hosts),
        "int_listings_with_metrics": lambda: intermediate.listings_with_metrics(cur.listings, cur.bookings, cur.reviews),
        "mart_listings": lambda: marts.mart_listings(done["int_listings_with_metrics"], cur.hosts),
        "mart_revenue": lambda: marts.mart_revenue(done["int_bookings_enriched"], cur.listings),
        "mart_host_performance": lambda: marts.mart_host_performance(cur.hosts, done["int_bookings_enriched"], cur.reviews),
    }
    for name, build in builds.items():
        done[name] = _store(spark, data_dir, name, build()) if name in names else stored_versions(spark, root, name)[-1]
    return done


def _publish_views(spark: SparkSession, data_dir: str) -> None:
    for name, (entity, *_) in STAGED.items():
        path = f"{data_dir.rstrip('/')}/{EXPORT_LAYOUT.format(table=entity.table)}"
        publish_view(spark, store_root(spark, data_dir), "silver", name, staging_query(name, [path]))


def publish_models(spark: SparkSession, data_dir: str) -> None:
    """Publish the staging views, the keyed tables and the marts."""
    _publish_views(spark, data_dir)
    _publish_models(spark, data_dir)


def depending_on(model: str) -> set[str]:
    """A model and all that read it, directly or through others."""
    found = {model}
    for name, inputs in INPUTS.items():  # inputs stand before their readers
        if found.intersection(inputs):
            found.add(name)
    return found


def run_changed_models(spark: SparkSession, data_dir: str, changed: str) -> DataFrame:
    """After a model's definition changed, rebuild only the tables that depend on it and run their checks.

    All models have to be published already.  Other stored tables are read as they are and not
    written.  Returns each model's rows and checks; the outcome is stored as the run's log entry, which
    a failed check marks as failed.
    """
    if changed not in STAGED and changed not in INPUTS:
        raise ValueError(f"unknown model {changed}")
    selected = depending_on(changed)
    _publish_views(spark, data_dir)
    stored = _publish_models(spark, data_dir, selected)
    relations = checks.Relations.of(
        Bronze.at(spark, data_dir), enriched=stored["int_bookings_enriched"], listing_metrics=stored["int_listings_with_metrics"]
    )
    checked = selected.intersection(checks.NOT_NULL)
    views = {name: spark.table(f"silver.{name}") for name in STAGED}
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("model"), F.lit(name in selected).alias("selected"), "row_count")
        for name, df in {**views, **stored}.items()
    ])
    if not checked:  # marts have no checks of their own
        return counts.select("*", F.lit(0).cast("long").alias("checks_run"), F.lit(0).cast("long").alias("checks_failed"))
    root = store_root(spark, data_dir)
    report = publish_table(checks.quality_report(relations, checked), root, "gold", "partial_quality_report")
    failed = F.count_if(~F.col("passed"))
    publish_table(report.agg(F.count("*").alias("checks_run"), failed.alias("checks_failed"), (failed == 0).alias("passed")), root, "gold", "run_outcome")
    per_model = report.groupBy(F.col("table_name").alias("model")).agg(F.count("*").alias("checks_run"), failed.alias("checks_failed"))
    return counts.join(per_model, "model", "left").fillna(0, ["checks_run", "checks_failed"])


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven relations; ``layer, name, kind, row_count`` as found under their names."""
    publish_models(spark, data_dir)
    snap_listings(spark, data_dir)
    snap_hosts(spark, data_dir)
    return published_relations(spark)


def published_relations(spark: SparkSession) -> DataFrame:
    """What is published, with the rows that each name gives now."""
    relations = [("silver", name, "view") for name in STAGED] + [(layer, name, "table") for name, layer in MODELS.items()]
    counts = [
        spark.table(f"{layer}.{name}").agg(F.count("*").alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        for layer, name, kind in relations
    ]
    return reduce(DataFrame.unionByName, counts)


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then read the scorecard from them as stored."""
    for mart in (mart_listings, mart_revenue, mart_host_performance):
        mart(spark, data_dir)
    return published_scorecard(spark)


def published_scorecard(spark: SparkSession) -> DataFrame:
    """The city scorecard of the marts that were published last."""
    return reports.city_scorecard(*(spark.table(f"gold.{n}") for n in ("mart_listings", "mart_revenue", "mart_host_performance")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish keyed tables and marts, then check them; the report is stored and published too."""
    stored = _publish_models(spark, data_dir)
    relations = checks.Relations.of(
        Bronze.at(spark, data_dir), enriched=stored["int_bookings_enriched"], listing_metrics=stored["int_listings_with_metrics"]
    )
    return publish_table(checks.quality_report(relations), store_root(spark, data_dir), "gold", "quality_report")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of a run's checks, stored as its log entry: ``passed`` is false for a failed run."""
    gate = checks.quality_gate(quality_report(spark, data_dir))
    return publish_table(gate, store_root(spark, data_dir), "gold", "run_outcome")


def changed_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose tier differs between the last two stored versions of the host mart."""
    before, after = stored_versions(spark, root, "mart_host_performance")
    return reports.host_tier_changes(before, after)
