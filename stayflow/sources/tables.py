"""Reading and writing layer tables: bronze appends, keyed tables and rebuilt marts.

Bronze is Parquet partitioned by ``ingestion_date`` with every column as text.  Keyed
(incrementally merged) tables and snapshots are immutable versions: each run writes a
new directory and the caller passes it as the next run's target, so a plan never
overwrites the path it is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stayflow.sources.schemas import BY_TABLE, Entity


def read_raw(spark: SparkSession, path: str, entity: Entity | str) -> DataFrame:
    """Scan a bronze table with its declared all-text schema.

    Declaring the schema keeps ``ingestion_date`` text even when it is a partition folder.
    """
    ent = BY_TABLE[entity] if isinstance(entity, str) else entity
    return spark.read.schema(ent.schema).parquet(path).select(*ent.raw_columns)


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write a new immutable version of a keyed table under ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root``, sorted (empty when there is no such folder)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` whose write has finished, sorted."""
    return [f for f in subfolders(spark, root) if path_exists(spark, f"{root}/{f}/_SUCCESS")]


def list_versions(spark: SparkSession, root: str, prefix: str = "batch=") -> list[int]:
    """Numbers of the ``<prefix><n>`` version folders under ``root`` (empty when there is none)."""
    names = [f[len(prefix):] for f in finished_folders(spark, root) if f.startswith(prefix)]
    return sorted(int(n) for n in names if n.isdigit())


def version_path(root: str, n: int, prefix: str = "batch=") -> str:
    return f"{root.rstrip('/')}/{prefix}{n:012d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
