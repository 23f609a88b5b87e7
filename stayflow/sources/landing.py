"""Landing CSV files: parse, number, validate and load them into bronze.

Files arrive as ``<entity>/ingestion_date=YYYY-MM-DD/<name>.csv`` with a header row.
Fields are quoted with ``"`` when they hold a comma, quote or line break, and quotes
are doubled.  An unquoted empty field is NULL while a quoted empty field is the empty
string, so the reader's NULL marker is a character that never occurs in text.

Spark's CSV reader parses each file in one task (quoted fields may span lines, so a
file cannot be split), skips blank lines, and keeps the raw text of a record whose field
count differs from the schema's.  Records are numbered per file from their consecutive scan
positions.  The header is read as each file's first record, since its own width decides which
records are malformed: files with fewer trailing columns, or more, load all the same.

Every bronze load carries a load id and is written with dynamic partition overwrite on
``(ingestion_date, _load_id)``: repeating a load (a retried stream micro-batch) rewrites
exactly its own partitions instead of appending twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.sources.compaction import read_compacted
from stayflow.sources.schemas import ENTITIES, Entity

# Marker for "no value" in the CSV reader: only an unquoted empty field becomes NULL.
CSV_NULL_MARKER = "\u0000"
CORRUPT = "_corrupt_record"
# Relative landing path: entity folder, ingestion_date folder, file name.
LANDING_PATH = r"([^/]+)/ingestion_date=([^/]+)/([^/]+)$"
# Bronze lineage columns added to rows loaded from landing files.
SOURCE_FILE = "_source_file"
RECORD_NO = "_record_no"
LOAD_ID = "_load_id"
# When a landing file was complete in its folder.
COMPLETED = "_completed_at"

CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "enforceSchema": "true",
    # The date comes from the path.  Partition folders are not looked for, so a stream may start
    # before its first file arrives.
    "recursiveFileLookup": "true",
}

RECORD_COLUMNS = ["entity", "file_path", "record_no", "record_key", "ingestion_date"]
MALFORMED_COLUMNS = ["file_path", "record_no", "field_count", "expected_fields"]
# Stored with each quarantined record: its first field and its raw text, for inspection.
QUARANTINE_COLUMNS = [*MALFORMED_COLUMNS, "record_key", "raw_record"]


def csv_schema(entity: Entity) -> T.StructType:
    return T.StructType([*entity.file_schema.fields, T.StructField(CORRUPT, T.StringType(), True)])


def bronze_schema(entity: Entity) -> T.StructType:
    """Bronze rows: raw text columns, lineage of landing loads, the load id."""
    return T.StructType([
        *entity.schema.fields,
        T.StructField(SOURCE_FILE, T.StringType(), True),
        T.StructField(RECORD_NO, T.LongType(), True),
        T.StructField(LOAD_ID, T.StringType(), True),
    ])


def relative_path(uri: Column) -> Column:
    """``<entity>/ingestion_date=.../<file>`` from a file URI."""
    return F.regexp_extract(uri, LANDING_PATH, 0)


def field_count(raw_record: Column) -> Column:
    """Fields in one CSV record's raw text: commas outside quoted fields, plus one.

    A quote opens a field only where one starts; elsewhere it is text.
    """
    unquoted = F.regexp_replace(raw_record, r'(^|,)"(?:[^"]|"")*+"', "$1")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)


def reader(spark: SparkSession, entity: Entity, streaming: bool = False):
    r = spark.readStream if streaming else spark.read
    r = r.schema(csv_schema(entity)).options(**CSV_OPTIONS)
    if streaming:
        # Keep listing every file however old its timestamp is relative to the newest one.
        r = r.option("maxFileAge", "106751991167d")
    return r


def parsed(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the relative path and ingestion date to raw parsed records."""
    path = relative_path(F.col("_metadata.file_path"))
    return df.select(
        *entity.columns,
        F.col(CORRUPT),
        path.alias("file_path"),
        F.regexp_extract(path, LANDING_PATH, 2).alias("ingestion_date"),
        F.col("_metadata.file_modification_time").alias(COMPLETED),
    )


def with_scan_order(df: DataFrame) -> DataFrame:
    """Tag each record with its position in the scan (a static DataFrame, or one micro-batch)."""
    return df.withColumn("__scan_order", F.monotonically_increasing_id())


def number_records(df: DataFrame, entity: Entity) -> DataFrame:
    """Records numbered from 1 per file in file order; those unlike their file's header are malformed.

    A file is parsed whole by one task, in order, so its records carry consecutive scan
    positions: the record number is the position minus that of the header.  Only the header's
    position and width (one small row per file) are aggregated and joined back; the records themselves are never shuffled or sorted, however large a
    single file is.
    """
    # Spark refuses to read the corrupt-record column alone.  The second condition is never
    # true; it keeps every plan over these records parsing a field as well.
    other_width = F.col(CORRUPT).isNotNull() | F.coalesce(F.length(entity.key) < 0, F.lit(False))
    fields = F.when(other_width, field_count(F.col(CORRUPT))).otherwise(F.lit(len(entity.columns)))
    headers = df.groupBy(F.col("file_path").alias("__f")).agg(
        F.min("__scan_order").alias("__header"), F.min_by(fields, "__scan_order").alias("__width")
    )
    numbered = df.join(headers, df["file_path"] == headers["__f"], "inner").where("__scan_order > __header")
    written = F.to_csv(F.struct(*entity.columns), {"escape": '"'})
    return numbered.select(
        F.lit(entity.name).alias("entity"),
        "file_path",
        (F.col("__scan_order") - F.col("__header")).cast("bigint").alias("record_no"),
        "ingestion_date",
        *entity.columns,
        F.when(F.col(entity.key) != "", F.col(entity.key)).alias("record_key"),
        (fields != F.col("__width")).alias("malformed"),
        fields.cast("bigint").alias("field_count"),
        F.col("__width").cast("bigint").alias("expected_fields"),
        F.coalesce(F.col(CORRUPT), written).alias("raw_record"),
    )


def read_landing(spark: SparkSession, paths: str | Sequence[str], entity: Entity | str) -> DataFrame:
    """All records of an entity's landing files (a folder, or a list of files), numbered and checked."""
    ent = ENTITIES[entity] if isinstance(entity, str) else entity
    files = [paths] if isinstance(paths, str) else list(paths)
    return number_records(with_scan_order(parsed(reader(spark, ent).csv(files), ent)), ent)


def good_records(records: DataFrame) -> DataFrame:
    return records.where(~F.col("malformed"))


def malformed_records(records: DataFrame) -> DataFrame:
    """Quarantine rows: records whose field count differs from the header's.

    The first field is kept with the raw text; it also keeps the CSV scan parsing fields,
    which Spark requires of a query that reads the corrupt-record column.
    """
    return records.where(F.col("malformed")).select(*QUARANTINE_COLUMNS)


def to_bronze_rows(records: DataFrame, entity: Entity, load_id: str, apart: bool = False) -> DataFrame:
    """Well-formed records as bronze rows: raw text columns unchanged, plus lineage.

    With ``apart`` each file has a load id of its own, which begins with ``load_id``.
    """
    load = F.concat(F.lit(f"{load_id}-"), F.md5("file_path")) if apart else F.lit(load_id)
    return good_records(records).select(
        *entity.columns,
        "ingestion_date",
        F.col("file_path").alias(SOURCE_FILE),
        F.col("record_no").alias(RECORD_NO),
        load.alias(LOAD_ID),
    )


def write_load(df: DataFrame, path: str) -> None:
    """Write one load to a bronze table; re-running the same load id replaces only its partitions."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date", LOAD_ID)
        .parquet(path)
    )


def write_quarantine(records: DataFrame, path: str, load_id: str) -> None:
    bad = malformed_records(records).withColumn(LOAD_ID, F.lit(load_id))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID).parquet(path)


def load_records(
    records: DataFrame, entity: Entity, bronze_path: str, quarantine_path: str, load_id: str, apart: bool = False
) -> None:
    """Append well-formed records to bronze and malformed ones to quarantine, idempotently per load id."""
    write_load(to_bronze_rows(records, entity, load_id, apart), bronze_path)
    write_quarantine(records, quarantine_path, load_id)


def new_load_id() -> str:
    return uuid.uuid4().hex


def read_bronze(spark: SparkSession, path: str, entity: Entity | str) -> DataFrame:
    """A pipeline bronze table with its lineage columns, merged or not."""
    ent = ENTITIES[entity] if isinstance(entity, str) else entity
    return read_compacted(spark, path, bronze_schema(ent))


def loaded_records(bronze: DataFrame, entity: Entity) -> DataFrame:
    """The load ledger of a bronze table: one row per record loaded from a landing file."""
    first = F.col(entity.key)
    return bronze.where(F.col(SOURCE_FILE).isNotNull()).select(
        F.lit(entity.name).alias("entity"),
        F.col(SOURCE_FILE).alias("file_path"),
        F.col(RECORD_NO).alias("record_no"),
        F.when(first != "", first).alias("record_key"),
        "ingestion_date",
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "file_path string, record_no bigint, field_count bigint, expected_fields bigint, "
        "record_key string, raw_record string, _load_id string"
    )
    return spark.read.schema(schema).parquet(path).select(*MALFORMED_COLUMNS)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file under ``root``: relative path, size and SHA-256 of its bytes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        relative_path(F.col("path")).alias("file_path"),
        F.col("length").alias("bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )
