"""Merkle manifest of a table: one root hash for all rows, and a witness that ties each row to it.

Rows of a group, in order, are the leaves of the group's tree.  Two neighbouring nodes become the
hash of both, the last one of an odd number the hash of itself, until one node is left.  The
groups' roots are the leaves of one more tree, whose root names the whole table.  A witness is the
list of a leaf's siblings on the way up; whoever holds the root can check a row with its witness
alone (``fold``).

Witnesses are built while leaves are appended.  A subtree that is complete on one side stays open
until its sibling is; then every leaf below it learns one sibling more.  A tree is cut into aligned
blocks of ``2**levels`` leaves that different tasks append.  The roots of the blocks are appended
in the same way one storey higher, which extends the witnesses of all blocks below.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayflow.session import ensure_shared_root

# A block of 4,096 leaves and their witnesses takes a few megabytes.
LEVELS = 12
STEPS = "array<struct<left:string,right:string>>"
STEP_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: a null as ``-``, others as their UTF-8 length, ``:`` and text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def _hash(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class OpenSubtrees:
    """Complete subtrees that wait for their right sibling, the largest first.

    Each has its level, its root and, for every leaf below it, the siblings known so far.
    """

    def __init__(self) -> None:
        self.open: list[tuple[int, str, list[list]]] = []

    def append(self, node: str) -> None:
        self._place(0, node, [[]])

    def _place(self, level: int, node: str, witnesses: list[list]) -> None:
        while self.open and self.open[-1][0] == level:
            _, left, earlier = self.open.pop()
            for steps in earlier:
                steps.append(("", node))
            for steps in witnesses:
                steps.append((left, ""))
            level, node, witnesses = level + 1, _hash(left, node), earlier + witnesses
        self.open.append((level, node, witnesses))

    def close(self, level: int) -> tuple[str, list[list]]:
        """Raise the last subtrees, which get no sibling any more, until one of ``level`` is left.

        With level 0 the tree ends as soon as a single node is left.
        """
        while len(self.open) > 1 or self.open[0][0] < level:
            at, node, witnesses = self.open.pop()
            for steps in witnesses:
                steps.append(("", ""))
            self._place(at + 1, _hash(node), witnesses)
        return self.open[0][1:]


def _append_all(block: pa.Table, levels: int) -> tuple[str, list[list]]:
    """Root and witnesses of a block whose rows are in order."""
    trees = OpenSubtrees()
    for node in block["_node"].to_pylist():
        trees.append(node)
    return trees.close(levels if block["_of"][0].as_py() > 1 << levels else 0)


def _in_order(rows: DataFrame, tree: Column, order: Sequence[Column]) -> DataFrame:
    """Rows with their tree, their place in it (from 0) and the number of its rows.

    Rows are range-partitioned and keep their position in the partition; only the counts of each
    tree's rows per partition are added up.
    """
    named = rows.withColumn("_tree", tree)
    placed = named.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    placed = placed.withColumn("_position", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_position", 33)
    runs = placed.groupBy("_tree", part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = runs.select(
        "_tree", "_part", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("_of"),
    )
    numbered = placed.withColumn("_part", part).join(shifts, ["_tree", "_part"])
    return numbered.withColumn("_at", F.col("_position") + F.col("_shift")).drop("_part", "_position", "_shift")


def _storeys(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those, up to one node for each tree."""

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        first = {c: block[c][0].as_py() for c in ("_tree", "_block", "_of")}
        return pa.table({
            "_tree": pa.array([first["_tree"]], pa.string()), "_at": pa.array([first["_block"]], pa.int64()),
            "_of": pa.array([(first["_of"] - 1 >> levels) + 1], pa.int64()),
            "_node": pa.array([_append_all(block, levels)[0]], pa.string()),
        })

    storeys, most = [nodes], nodes.agg(F.max("_of")).first()[0] or 0
    while most > 1 or len(storeys) == 1:
        blocks = storeys[-1].select("_tree", "_at", "_of", "_node", F.shiftright("_at", levels).alias("_block"))
        roots = blocks.groupBy("_tree", "_block").applyInArrow(root, "_tree string, _at long, _of long, _node string")
        storeys.append(roots.checkpoint())
        most = (most - 1 >> levels) + 1
    return storeys


def _extend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Nodes with their witnesses, from those of their blocks' roots (``_tree, _at, _steps``)."""
    blocks = nodes.withColumn("_block", F.shiftright("_at", levels))
    schema = StructType([*blocks.schema.fields, *above.select("_steps").schema.fields])

    def attach(block: pa.Table, root: pa.Table) -> pa.Table:
        if not block.num_rows:
            return block.append_column("_steps", pa.array([], STEP_TYPE))
        block = block.sort_by("_at")
        further = [(s["left"], s["right"]) for s in root["_steps"][0].as_py()]
        witnesses = _append_all(block, levels)[1]
        sizes = pa.array([0, *(len(w) + len(further) for w in witnesses)], pa.int32()).to_numpy().cumsum(dtype="int32")
        left = pa.array([s[0] for w in witnesses for s in (*w, *further)], pa.string())
        right = pa.array([s[1] for w in witnesses for s in (*w, *further)], pa.string())
        steps = pa.ListArray.from_arrays(pa.array(sizes), pa.StructArray.from_arrays([left, right], ["left", "right"]))
        return block.append_column("_steps", steps)

    pairs = blocks.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_at"))
    return pairs.applyInArrow(attach, schema).drop("_block")


def build_manifest(rows: DataFrame, leaf: str, group: str, order: Sequence[str], levels: int = LEVELS) -> DataFrame:
    """Rows with ``subroot`` (root of their group), ``root`` (of the table) and ``witness``.

    ``leaf`` holds each row's hash.  Groups are text in the order of its bytes, a null group first.
    Null order columns come first, rows that tie are ordered by their leaf; equal rows are leaves of
    their own.  A table without rows has no manifest.  Other columns stay; those with the names of
    the result are replaced.
    """
    ensure_shared_root(rows.sparkSession)
    columns = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = _in_order(rows.select(*columns, F.col(leaf).alias("_node")), tree, [F.col(c) for c in (*order, leaf)])
    groups = _storeys(leaves, levels)
    subroots = groups[-1].select(F.col("_tree").alias("_group"), "_node")
    whole = _storeys(_in_order(subroots, F.lit(""), [F.col("_group")]), levels)

    above = whole[-1].select("_tree", "_at", F.array().cast(STEPS).alias("_steps"))
    for nodes in whole[-2::-1]:
        above = _extend(nodes, above, levels)
    top = whole[-1].select(F.col("_node").alias("root"))
    above = above.select(F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_at"), "_steps").checkpoint()
    for nodes in groups[-2::-1]:
        above = _extend(nodes, above, levels)
    named = groups[-1].select("_tree", F.col("_node").alias("subroot")).crossJoin(F.broadcast(top))  # one row
    return above.join(named, "_tree").select(*columns, "subroot", "root", F.col("_steps").alias("witness"))
