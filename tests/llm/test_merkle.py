"""Manifests against trees built level by level on one machine."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stayflow.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings level by level."""
    siblings: list[list[str]] = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    nodes = list(leaves)
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for i, members in enumerate(below):
            other = nodes[i ^ 1 : (i ^ 1) + 1]
            for leaf in members:
                siblings[leaf] += other
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], siblings


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


ROWS = [(i * 3 - 5, ["en", "de", None, "é"][(i * i) % 7 % 4], "tëxt " * (i % 5)) for i in range(61)]
ROWS += [(7_000, "single", None), (-9, "", "a group without a name"), (None, "en", "no id"), (4, "en", "again"), (4, "en", "again")]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_witnesses_equal_those_of_a_single_machine(spark, levels):
    rows = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").repartition(5)
    leaves = rows.withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("lang"), F.col("text"))).withColumn("root", F.lit("mine"))
    manifest = merkle.build_manifest(leaves, "leaf", "lang", ["doc_id"], levels)
    found = manifest.withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).collect()

    groups: dict = {}
    for doc_id, lang, text in ROWS:
        leaf = digest(*map(value, (doc_id, lang, text)))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, outer = tree([inner[g][0] for g in names])
    expected = sorted(
        (leaf, inner[g][0], root, "".join(steps + outer[names.index(g)]))
        for g in names for (*_, leaf), steps in zip(sorted(groups[g]), inner[g][1])
    )
    joined = [(r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.witness)) for r in found]
    assert sorted(joined) == expected
    assert {r.folded for r in found} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "en", f"text {i}") for i in range(9)], "doc_id long, lang string, text string")
    leaves = rows.withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("text")))
    manifest = merkle.build_manifest(leaves, "leaf", "lang", ["doc_id"], levels=2)
    changed = merkle.leaf_hash(F.col("doc_id"), F.concat("text", F.lit("!")))
    assert manifest.where(merkle.fold(changed, F.col("witness")) == F.col("root")).count() == 0


def test_a_table_without_rows_has_no_manifest(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest = merkle.build_manifest(rows, "leaf", "lang", ["doc_id"])
    assert manifest.columns == ["doc_id", "lang", "leaf", "subroot", "root", "witness"]
    assert manifest.count() == 0


def test_lengths_keep_values_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "")], "x string, y string")
    hashes = {r[0] for r in rows.select(merkle.leaf_hash(F.col("x"), F.col("y"))).collect()}
    assert len(hashes) == 5
