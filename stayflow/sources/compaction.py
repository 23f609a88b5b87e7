"""Merging the many small files that continuous loading leaves in a bronze table.

Loads write one folder for each ingestion date and load.  ``compact`` writes the rows of small folders
again, as few files for each date, beside the table, and then stores a log of the folders that these
replace.  Readers take the latest log, so they see the small files or the merged ones, never both,
and a merge that fails half-way changes nothing.

The replaced folders stay on disk for queries that still read them; ``replaced_folders`` names them for
whoever clears the storage.  A load that is repeated after its folder was merged writes the same rows
to the same folder, which stays replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayflow.sources.tables import list_versions, path_exists, version_path

TARGET_BYTES = 128 << 20
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null
LOG = "folder string, merged boolean"


def _merged_root(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def _folders(spark: SparkSession, root: str) -> DataFrame:
    """Data files and bytes of every folder, named by its two levels below ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "folder string, files long, bytes long")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    folder = F.regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1)
    return listed.groupBy(folder.alias("folder")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Folders of merged files to read, and folders of loads that they replace."""
    root = f"{_merged_root(path)}/log"
    runs = list_versions(spark, root, "run=")
    return spark.read.schema(LOG).parquet(version_path(root, runs[-1], "run=")) if runs else spark.createDataFrame([], LOG)


def _live(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    """The folders that hold the table's rows under a log."""
    loads = _folders(spark, path).join(log.where("NOT merged"), "folder", "left_anti")
    merged = _folders(spark, f"{_merged_root(path)}/data").join(log.where("merged"), "folder", "left_semi")
    return loads.withColumn("merged", F.lit(False)).unionByName(merged.withColumn("merged", F.lit(True)))


def _read(spark: SparkSession, path: str, schema: StructType, folders: Iterable, *more: Column) -> DataFrame:
    """The rows of some live folders; their names pass through the driver, as Spark's own file lists do."""
    found = spark.createDataFrame([], schema).select("*", *(F.lit(0).cast("long").alias("_row") for _ in more))
    folders = list(folders)
    for merged, root in ((False, path.rstrip("/")), (True, f"{_merged_root(path)}/data")):
        paths = [f"{root}/{f.folder}" for f in folders if f.merged == merged]
        if paths:
            rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
            found = found.unionByName(rows.select(*schema.names, *more))
    return found


def read_compacted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a bronze table, from merged files where there are some."""
    if not path_exists(spark, f"{_merged_root(path)}/log"):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return _read(spark, path, schema, _live(spark, path, _log(spark, path)).collect())


def replaced_folders(spark: SparkSession, path: str) -> DataFrame:
    """Folders of the table that merged files have replaced; no new query reads them."""
    return _log(spark, path).where("NOT merged").select("folder")


def _date(folder: Column) -> Column:
    name = F.regexp_extract(folder, "ingestion_date=([^/]+)", 1)
    return F.when(name != NO_DATE, F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def _to_merge(live: DataFrame, target_bytes: int) -> DataFrame:
    """Folders whose files are worth merging, with the number of files their date's rows will take.

    Folders of large files stay as they are, unless all files of the date fit into one.  What has been
    merged is only merged again together with newer loads.
    """
    date = Window.partitionBy("ingestion_date")
    small = (F.sum("bytes").over(date) <= target_bytes) | (F.col("bytes") < F.col("files") * (target_bytes / 2))
    chosen = live.withColumn("ingestion_date", _date(F.col("folder"))).withColumn("_small", small).where("_small")
    return chosen.select(
        "folder", "merged", "ingestion_date", F.ceil(F.sum("bytes").over(date) / target_bytes).alias("parts"),
        F.sum("files").over(date).alias("_files"), F.min("merged").over(date).alias("_old"),
    ).where("_files > parts AND NOT _old")


def compact(spark: SparkSession, path: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files date by date; returns rows, files before and files after for each date.

    No row changes, and no date ends with more files than before.  Without new loads, a second run
    changes nothing.
    """
    log = _log(spark, path)
    before = _live(spark, path, log)
    chosen = _to_merge(before, target_bytes).collect()
    after = before
    if chosen:
        name = f"merge={uuid.uuid4().hex}"
        data, logs = f"{_merged_root(path)}/data", f"{_merged_root(path)}/log"
        parts = spark.createDataFrame(list({(c.ingestion_date, c.parts) for c in chosen}), "_date string, parts long")
        rows = _read(spark, path, schema, chosen, F.col("_metadata.row_index").alias("_row"))
        placed = rows.join(F.broadcast(parts), F.col("ingestion_date").eqNullSafe(F.col("_date")))  # a row for each date
        spread = placed.repartition("ingestion_date", F.col("_row") % F.col("parts")).select(*schema.names)
        spread.write.partitionBy("ingestion_date").parquet(f"{data}/{name}")

        done = spark.createDataFrame([(c.folder, c.merged) for c in chosen], LOG)
        written = _folders(spark, data).where(F.col("folder").startswith(name)).select("folder", F.lit(True).alias("merged"))
        kept = log.join(done.where("merged"), "folder", "left_anti")
        log = kept.unionByName(done.where("NOT merged")).unionByName(written)
        runs = list_versions(spark, logs, "run=")
        log.coalesce(1).write.parquet(version_path(logs, runs[-1] + 1 if runs else 1, "run="))
        after = _live(spark, path, _log(spark, path))

    def files(live: DataFrame, name: str) -> DataFrame:
        return live.groupBy(_date(F.col("folder")).alias("ingestion_date")).agg(F.sum("files").alias(name))

    counts = read_compacted(spark, path, schema).groupBy("ingestion_date").agg(F.count("*").alias("row_count"))
    told = counts.unionByName(files(before, "files_before"), True).unionByName(files(after, "files_after"), True)
    return told.groupBy("ingestion_date").agg(*(F.sum(c).alias(c) for c in ("row_count", "files_before", "files_after")))
