"""Merged bronze files: the same rows, fewer files, nothing repeated by later loads."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayflow.sources.compaction import compact, replaced_folders
from stayflow.sources.landing import bronze_schema, read_bronze, write_load
from stayflow.sources.schemas import HOSTS

SCHEMA = bronze_schema(HOSTS)


def load(spark, path, load_id, dates, rows=3):
    """A made-up load: every date gets the same few hosts."""
    names = {"host_id": "H", "ingestion_date": None, "_load_id": load_id}
    made = [tuple({**names, "host_id": f"H{i // 2}", "ingestion_date": d}.get(c) for c in SCHEMA.names) for d in dates for i in range(rows)]
    write_load(spark.createDataFrame(made, SCHEMA).repartition(2, F.rand(1)), path)


def rows(spark, path):
    return Counter(map(tuple, read_bronze(spark, path, HOSTS).collect()))


def report(found):
    return {r.ingestion_date: (r.row_count, r.files_before, r.files_after) for r in found.collect()}


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze/raw_hosts"


def test_small_files_become_one_for_each_date(spark, path):
    load(spark, path, "a", ["2025-01-01", "2025-01-02", None])
    load(spark, path, "b", ["2025-01-01", "50% a+b"])
    before = rows(spark, path)
    files = Counter(r.d for r in read_bronze(spark, path, HOSTS).select(F.col("ingestion_date").alias("d"), "_metadata.file_path").distinct().collect())
    first = report(compact(spark, path, SCHEMA))
    assert first == {d: (6 if d == "2025-01-01" else 3, n, 1) for d, n in files.items()}
    assert rows(spark, path) == before
    again = report(compact(spark, path, SCHEMA))
    assert again == {d: (n, 1, 1) for d, (n, _, _) in first.items()}
    assert replaced_folders(spark, path).where("folder LIKE '%2025-01-01%'").count() == 2


def test_loads_go_on_after_a_merge(spark, path):
    load(spark, path, "a", ["2025-01-01"])
    load(spark, path, "b", ["2025-01-01"])
    compact(spark, path, SCHEMA)
    before = rows(spark, path)
    load(spark, path, "b", ["2025-01-01"])  # repeated, as after a failure before its progress was saved
    assert rows(spark, path) == before
    load(spark, path, "c", ["2025-01-01", "2025-01-03"])
    more = rows(spark, path)
    assert more.total() == before.total() + 6
    assert {d: r[2] for d, r in report(compact(spark, path, SCHEMA)).items()} == {"2025-01-01": 1, "2025-01-03": 1}
    assert rows(spark, path) == more


def test_large_dates_take_several_files(spark, path):
    # Files of a few kilobytes stand for large ones, so Spark must not join their tasks.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    try:
        _check_large_dates(spark, path)
    finally:
        spark.conf.unset(joined)


def _check_large_dates(spark, path):
    for name in "abcdef":
        load(spark, path, name, ["2025-01-01"], rows=200)
    before = rows(spark, path)
    (count, had, has), = report(compact(spark, path, SCHEMA, target_bytes=8000)).values()
    assert count == 1200 and 1 < has < had
    assert rows(spark, path) == before
    assert report(compact(spark, path, SCHEMA, target_bytes=8000)) == {"2025-01-01": (1200, has, has)}
