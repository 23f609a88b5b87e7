"""Relations published by name in Spark's catalog: live views and stored tables.

Consumers query ``silver.stg_bookings`` or ``gold.mart_revenue`` and need no folder.  A view holds a
query over raw files and finds new ones each time it is read.  A table is written to a new version
folder first; then its name is pointed there, so a reader sees the old rows or the new ones, and a
query that still reads the old version finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.sources.tables import list_versions, version_path


def _layer(spark: SparkSession, layer: str, root: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")


def version_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/tables/{name}"


def stored_versions(spark: SparkSession, root: str, name: str) -> list[DataFrame]:
    """The two latest stored versions of a table, the older one first (fewer if there are fewer)."""
    folder = version_folder(root, name)
    return [spark.read.parquet(version_path(folder, n, "run=")) for n in list_versions(spark, folder, "run=")[-2:]]


def point_table(spark: SparkSession, root: str, layer: str, name: str, path: str) -> DataFrame:
    """Let ``<layer>.<name>`` name the stored table at ``path``."""
    _layer(spark, layer, root)
    full = f"{layer}.{name}"
    stored = spark.read.parquet(path)
    if spark.catalog.tableExists(full) and spark.table(full).dtypes == stored.dtypes:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    else:  # not published yet, or with other columns; an external table's files stay
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, path=path, source="parquet")
    return spark.table(full)


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Store the rows as the next version under ``root`` and publish them; returns what was stored."""
    spark, folder = df.sparkSession, version_folder(root, name)
    done = list_versions(spark, folder, "run=")
    path = version_path(folder, done[-1] + 1 if done else 1, "run=")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return point_table(spark, root, layer, name, path)


def publish_view(spark: SparkSession, root: str, layer: str, name: str, query: str) -> DataFrame:
    """Publish a query over files or other published relations; nothing is stored."""
    _layer(spark, layer, root)
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")
    return spark.table(f"{layer}.{name}")
