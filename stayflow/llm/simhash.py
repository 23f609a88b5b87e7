"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves.  31 bits of a half are a point near the codewords of a perfect Hamming code: each
point lies within one bit of exactly one codeword (the covering radius is 1).  The codewords
are the anchors.  A fingerprint is sent to every anchor within covering radius plus threshold,
two bits, which are 16 of 67 million per half.  Points one bit apart share the anchor next to
either of them, so comparing the fingerprints at each anchor finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from stayflow.llm.batches import each_text
from stayflow.llm.components import connected_components
from stayflow.session import ensure_shared_root

SEED = 42
MOST_BITS = 3
# Fingerprints at one anchor that are compared pair by pair; more are searched from one to the next.
FEW = 32
ROWS_AT_ONCE = 1 << 16


def fingerprint_words(text: str, words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set if more than half of the shingle hashes have it; repeated shingles count each time.
    A text with fewer words is one shingle, one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i : i + n] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 4096):
        ones += np.unpackbits(hashes[part : part + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, words: int = 3) -> Column:
    """SimHash of a text column; a null text counts as empty."""

    @F.arrow_udf(LongType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_words(t, words) for t in each_text(texts)], pa.int64())

    return run(text)


def _flips() -> np.ndarray:
    """For each syndrome, the bits whose change leads to the 16 codewords within two bits."""
    bit = [0, *(1 << i for i in range(31))]
    rows = [[0] * 16]  # a codeword has no other within two bits
    rows += [[bit[i] | bit[i ^ s] for i in range(32) if i < i ^ s] for s in range(1, 32)]
    return np.array(rows, np.int64)


FLIPS = _flips()


def anchors(points: np.ndarray) -> np.ndarray:
    """The codewords within two bits of each 31-bit point, 16 to a row."""
    syndrome = np.zeros(len(points), np.int64)
    for i in range(31):
        syndrome ^= (points >> i & 1) * (i + 1)
    return points[:, None] ^ FLIPS[syndrome]


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint and anchor near one of its halves."""
    for batch in batches:
        points = batch["fingerprint"].to_numpy()
        low, high = anchors(points & 0x7FFFFFFF), anchors(points >> 32 & 0x7FFFFFFF) | 1 << 31
        columns = np.hstack([low, high]).ravel(), np.repeat(points, 32), np.repeat(batch["first"].to_numpy(), 32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "fingerprint", "first"])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def _spread(points: np.ndarray, names: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all near fingerprints of a large group, one for each at most."""
    rest = np.arange(len(points))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        root = names[reached[0]]
        while reached:
            near = _near(points[rest], points[reached.pop()])
            reached += rest[near].tolist()
            yield from zip(names[rest[near]].tolist(), repeat(int(root)))
            rest = rest[~near]


def _forest(links: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """As many of the links as it takes to keep connected what they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for a, b in links:
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near fingerprints at the same anchor; rows come sorted by anchor."""
    held, last = [np.empty((3, 0), np.int64)], False
    while not last:
        batch = next(batches, None)
        last = batch is None
        if not last:
            held.append(np.stack([batch[c].to_numpy() for c in ("anchor", "fingerprint", "first")]))
        if not last and sum(h.shape[1] for h in held) < ROWS_AT_ONCE:
            continue
        rows = np.hstack(held)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1))
        whole = rows.shape[1] if last else starts[-1]  # the last anchor may go on in the next batch
        held, rows, starts = [rows[:, whole:]], rows[:, :whole], starts[starts < whole]
        sizes = np.diff(starts, append=whole)
        links: set[tuple[int, int]] = set()
        for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
            links.update(_spread(rows[1, start : start + size], rows[2, start : start + size]))
        few = np.repeat(sizes <= FEW, sizes)
        for gap in range(1, int(min(FEW, sizes.max(initial=1)))):
            at = np.flatnonzero((rows[0, gap:] == rows[0, :-gap]) & few[gap:])
            at = at[_near(rows[1, at], rows[1, at + gap])]
            links.update(zip(rows[2, at].tolist(), rows[2, at + gap].tolist()))
        a, b = np.array([x for x in _forest(links) if x[0] != x[1]], np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(
    docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text", more: Sequence[str] = (),
) -> DataFrame:
    """``id_col, fingerprint, component_id``: the group of every document, after the columns ``more``.

    Documents are linked if their fingerprints differ in at most three bits; a group holds all
    that links reach, and is named by its smallest id.  Ids are whole numbers.  A document
    with a null id belongs to its group but does not name it (null if no other does).
    """
    ensure_shared_root(docs.sparkSession)
    prints = docs.select(*more, F.col(id_col), simhash(F.col(text_col), words).alias("fingerprint")).checkpoint()
    # Equal fingerprints are one point, so copies cost nothing from here on.
    points = prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("first")).checkpoint()
    sent = points.where("first is not null").mapInArrow(_send, "anchor long, fingerprint long, first long")
    links = sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_link, "a long, b long")
    groups = connected_components(links)
    named = points.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_point"), F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named.repartition("component_id", "_point"), F.col("fingerprint") == F.col("_point")).select(
        *more, id_col, "fingerprint", "component_id"
    )
