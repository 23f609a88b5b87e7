"""Audits of the landing zone: file inventory, late files, and records a strict mark skips.

``arrivals`` is the file-arrival log (``file_path, arrived_at``), one row per landing
file, as the storage's object-created notifications provide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.temporal import utc_day
from stayflow.sources.landing import LANDING_PATH


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add ``entity`` (first folder) and ``ingestion_date`` (text after ``ingestion_date=``)."""
    return files.withColumn("entity", F.regexp_extract("file_path", LANDING_PATH, 1)).withColumn(
        "ingestion_date", F.regexp_extract("file_path", LANDING_PATH, 2)
    )


def landing_file_audit(arrivals: DataFrame, records: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per file: entity, date, arrival, record and malformed counts, and the earlier
    file it repeats byte for byte (``same_as``)."""
    counts = records.groupBy(F.col("file_path").alias("__f")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed")
    )
    files = with_path_parts(arrivals.select("file_path", "arrived_at")).join(
        inventory.select(F.col("file_path").alias("__i"), "sha256"), F.col("file_path") == F.col("__i"), "left"
    )
    first_copy = files.groupBy(F.col("sha256").alias("__h")).agg(
        F.min(F.struct("arrived_at", "file_path")).alias("__first")
    )
    with_first = files.join(first_copy, files["sha256"] == first_copy["__h"], "left")
    same_as = F.when(F.col("arrived_at") > F.col("__first.arrived_at"), F.col("__first.file_path"))
    out = with_first.join(counts, with_first["file_path"] == counts["__f"], "left")
    return out.select(
        "file_path", "entity", "ingestion_date", "arrived_at",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
        same_as.alias("same_as"),
    )


def late_landing_files(arrivals: DataFrame) -> DataFrame:
    """Files arriving after a file of the same entity with a later ingestion date.

    ``newest_before`` is the greatest ingestion date among the entity's files that arrived
    strictly earlier: the maximum over earlier arrival days (one row per day) combined with
    the maximum over earlier files of the same day, so no window spans an entity's files.
    """
    files = with_path_parts(arrivals.select("file_path", "arrived_at")).withColumn(
        "__day", utc_day("arrived_at")
    ).withColumn("__t", F.unix_micros("arrived_at"))
    per_day = files.groupBy("entity", "__day").agg(F.max("ingestion_date").alias("__day_max"))
    earlier_days = Window.partitionBy("entity").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        F.col("entity").alias("__e"), F.col("__day").alias("__d"), F.max("__day_max").over(earlier_days).alias("__before_day")
    )
    earlier_same_day = Window.partitionBy("entity", "__day").orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__before_in_day", F.max("ingestion_date").over(earlier_same_day))
    joined = files.join(per_day, (files["entity"] == per_day["__e"]) & (files["__day"] == per_day["__d"]), "left")
    newest_before = F.greatest("__before_day", "__before_in_day")
    return joined.withColumn("newest_before", newest_before).where(
        F.col("newest_before") > F.col("ingestion_date")
    ).select("file_path", "entity", "ingestion_date", "arrived_at", "newest_before")


def skipped_by_mark(records: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Well-formed booking records dated on or before the mark of the run that first saw their file.

    ``first_seen`` holds ``file_path, mark`` (a date) for each bookings file.
    """
    good = records.where(~F.col("malformed"))
    fs = first_seen.select(F.col("file_path").alias("__f"), "mark")
    joined = good.join(fs, good["file_path"] == fs["__f"], "inner")
    return joined.where(F.col("ingestion_date") <= F.date_format("mark", "yyyy-MM-dd")).select(
        "file_path", "record_no", F.col("booking_id"), "ingestion_date", F.date_format("mark", "yyyy-MM-dd").alias("mark")
    )


# DuckDB reference SQL over the landing export (its arrival log).
LATE_LANDING_FILES_SQL = (
    "WITH f AS (SELECT file_path, regexp_extract(file_path, '([^/]+)/ingestion_date=([^/]+)/([^/]+)$', 1) AS entity, "
    "regexp_extract(file_path, '([^/]+)/ingestion_date=([^/]+)/([^/]+)$', 2) AS ingestion_date, arrived_at "
    "FROM landing_files), "
    "n AS (SELECT a.file_path, max(b.ingestion_date) AS newest_before FROM f a JOIN f b "
    "ON a.entity = b.entity AND b.arrived_at < a.arrived_at GROUP BY a.file_path) "
    "SELECT f.file_path, f.entity, f.ingestion_date, f.arrived_at, n.newest_before FROM f "
    "JOIN n ON f.file_path = n.file_path WHERE n.newest_before > f.ingestion_date"
)
