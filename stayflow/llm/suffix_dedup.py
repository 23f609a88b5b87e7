"""Removal of passages that occur more than once, with a distributed sparse suffix array.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere else, in the
same document or another.  A full suffix array of a large corpus would be many times the corpus,
so only some suffixes are sorted, chosen so that no repeated string is missed:

* Every string of ``length`` bytes has an anchor, the place inside it where a hash of the next bytes
  is least.  Equal strings have the same anchor, and neighbouring strings mostly share one.
* Blocks of some bytes behind the anchors are counted.  A string can only be repeated if the
  block behind its anchor is.
* The suffixes at repeated blocks, with all strings of that anchor, are range-partitioned by their
  leading block, using splitters that Spark samples.  A splitter never separates equal blocks, so
  suffixes that may match meet in one bucket and nothing is left to compare across boundaries.
* Spark brings a bucket into the order of its leading blocks, on disk if need be.  The bucket is then
  worked through in chunks of a few megabytes that end between two blocks: a chunk sorts its suffixes
  word by word (multikey quicksort: only ties go on to the next word) and looks for equal strings
  among neighbours that share the whole block.  Memory does not grow with the bucket.

Copies of one passage are thinned out before they are sent: of equal stretches that one task
meets two travel, and the rest are known to be repeated.

A passage that very many documents share has as many different stretches at its two ends, all
behind one block.  Such a block is not left to one bucket: its strings travel one by one, ordered by
their own digests, which spreads them over all buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_128_digest, xxh64_digest, xxh64_intdigest

from stayflow.llm.batches import each_text

LENGTH = 400
BLOCK = 104  # the longest block behind an anchor
CHUNK = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
HASHED_AT_ONCE = 1 << 19
SENT_AT_ONCE = 4096
# Places of one block up to which their stretches meet in one bucket, as about half a megabyte.
CROWDED = 1024
# Digests that a task remembers for thinning out copies; it then starts anew and sends some more.
REMEMBERED = 1 << 19
SUFFIX = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("lead", pa.binary()), ("stretch", pa.binary())])

KEPT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def block_size(length: int) -> int:
    """Bytes of the blocks that stand for strings of ``length`` bytes, in whole words."""
    return min(BLOCK, length // 24 * 8)


def anchored(data: bytes, length: int) -> np.ndarray:
    """Anchors of all strings of ``length`` bytes: rows of anchor, first and last string start."""
    n = len(data)
    if n < length:
        return np.empty((0, 3), np.int64)
    block = block_size(length)
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 8)[: n - block + 1]
    least = np.ascontiguousarray(grams).view(np.uint64).ravel() * MIX
    least = least >> np.uint64(32) << np.uint64(32) | np.arange(len(least), dtype=np.uint64)
    window, width = length - block + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = n - length + 1
    least = np.minimum(least[:starts], least[window - width : window - width + starts]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(least, prepend=np.uint64(n)))
    return np.stack([least[first].astype(np.int64), first, np.append(first[1:], starts) - 1], axis=1)


def _blocks(length: int):
    """The blocks behind all anchors, as hashes, with their document and place."""
    block = block_size(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = text.as_buffer() if text.is_valid else b""
                at = anchored(data, length)[:, 0].tolist()
                view = memoryview(data)
                rows.append(np.full(len(at), row))
                places += at
                hashes += [xxh64_intdigest(view[p : p + block]) for p in at]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(rows) if rows else [], pa.int64()), pa.array(places, pa.int32()),
                pa.array(np.array(hashes, np.uint64).view(np.int64)),
            ], ["row", "at", "block"])

    return run


def _suffixes(length: int, text_col: str, keep_first: bool):
    """The suffixes at wanted anchors, each with the stretch that holds all strings of its anchor.

    Behind a crowded block each string is a row of its own, with its digest and an empty stretch.
    What is known to be repeated has no stretch.  Of equal stretches the first two are sent.
    """
    block = block_size(length)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), SUFFIX.types)), schema=SUFFIX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: Counter[bytes] = Counter()
        before = None

        def enough(digest: bytes) -> bool:
            sent[digest] += 1
            return sent[digest] > 2

        for batch in batches:
            out: list[tuple] = []
            for row, text, wanted, crowded in zip(batch["_row"].to_pylist(), batch[text_col], batch["_wanted"], batch["_crowded"]):
                wanted, crowded = wanted.as_py(), set(crowded.as_py() or ())
                if not wanted or not text.is_valid or (keep_first and row == before):
                    continue
                before = row
                data = text.as_buffer().to_pybytes()
                places = anchored(data, length)
                for at, first, last in places[np.isin(places[:, 0], wanted)].tolist():
                    stretch = data[first : last + length]
                    if enough(b"+" + xxh3_128_digest(stretch)):  # equal stretches have equal anchors
                        out.append((row, first, last + length, xxh64_digest(f"{row} {at}"), None))
                    elif at not in crowded:
                        out.append((row, first, last + length, data[at : at + block], stretch))
                    else:
                        known = None
                        for start in range(first, last + 1):
                            digest = xxh3_128_digest(data[start : start + length])
                            if enough(digest):
                                known = start if known is None else known
                                continue
                            out.append((row, start, start + length, digest, b""))
                            if known is not None:
                                out.append((row, known, start - 1 + length, digest, None))
                                known = None
                        if known is not None:
                            out.append((row, known, last + length, xxh64_digest(f"{row} {at}"), None))
                    if len(sent) > REMEMBERED:
                        sent.clear()
                    if len(out) >= SENT_AT_ONCE:
                        yield table(out)
                        out = []
            if out:
                yield table(out)

    return run


def multikey_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and for each place in it the number of its run of equal rows.

    Rows are sorted by one column after another, and only those that are still tied go on.
    """
    order, run = np.arange(len(words)), np.zeros(len(words), np.int64)
    for k in range(words.shape[1]):
        sizes = np.bincount(run)
        tied = np.flatnonzero(sizes[run] > 1)
        if not len(tied):
            break
        key = words[order[tied], k]
        by = np.lexsort([key, run[tied]])
        order[tied] = order[tied][by]
        key = key[by]
        new = np.ones(len(run), bool)
        new[1:] = run[1:] != run[:-1]
        new[tied[1:]] |= (key[1:] != key[:-1])
        run = np.cumsum(new) - 1
    return order, run


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def string_hashes(stretches: list[bytes], length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in each stretch, one stretch after the other."""
    codes = np.frombuffer(b"".join(stretches), np.uint8).astype(np.uint64) * MIX
    codes ^= codes >> np.uint64(29)
    size = 1 << int(len(codes)).bit_length()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(BASE, size)[: len(codes)], out=sums[1:])
    ends = np.cumsum([len(s) for s in stretches])
    inside = np.ones(len(codes), bool)
    for end in ends.tolist():
        inside[end - length + 1 : end] = False
    starts = np.flatnonzero(inside)
    return (sums[starts + length] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts]


def _again(keys: np.ndarray, rows: np.ndarray, starts: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which strings have an equal one elsewhere; with ``keep_first`` the first of them does not count."""
    by = np.lexsort([starts, rows, keys]) if keep_first else np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[by[1:]] != keys[by[:-1]]
    again = np.empty(len(keys), bool)
    if keep_first:
        first = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again[by] = (rows[by] != rows[first]) | (starts[by] != starts[first])
    else:
        again[by] = ~new | np.append(~new[1:], False)
    return again


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of moderate size that end between two blocks."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < CHUNK:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = table["lead"][-1]
        whole = table.num_rows - pc.sum(pc.equal(table["lead"], last)).as_py()
        if whole:
            yield table.slice(0, whole)
        # The last block may go on in the next batch; its rows are copied, so that the others are freed.
        held = table.take(pa.array(range(whole, table.num_rows))).to_batches()
        size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _repeats(length: int, keep_first: bool):
    """Repeated strings among the suffixes of one bucket, as spans of their documents."""

    def spans(rows, starts, ends) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (rows, starts, ends)], ["row", "start", "end"])

    def single(table: pa.Table) -> pa.RecordBatch:
        """Strings that travelled one by one, by their digests."""
        digests = np.frombuffer(b"".join(table["lead"].to_pylist()), ">u8").reshape(-1, 2)
        order, run_of = multikey_runs(digests)
        keys = np.empty(len(order), np.int64)
        keys[order] = run_of
        rows, starts, ends = (table[c].to_numpy() for c in ("row", "start", "end"))
        again = _again(keys, rows, starts, keep_first)
        return spans(rows[again], starts[again], ends[again])

    def shared(table: pa.Table) -> pa.RecordBatch:
        """Strings of stretches that stand at equal blocks."""
        rows, first = table["row"].to_numpy(), table["start"].to_numpy()
        leads, stretches = table["lead"].to_pylist(), table["stretch"].to_pylist()
        order, run_of = multikey_runs(np.frombuffer(b"".join(leads), ">u8").reshape(len(leads), -1))
        several = np.bincount(run_of)[run_of] > 1
        order, run_of = order[several], run_of[several]
        if not len(order):
            return spans([], [], [])
        sizes = np.array([len(stretches[i]) for i in order])
        counts = sizes - length + 1
        hashes, part = [], np.cumsum(sizes) // HASHED_AT_ONCE
        for group in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            hashes.append(string_hashes([stretches[i] for i in group], length))
        keys = np.concatenate(hashes) ^ np.repeat(run_of.astype(np.uint64) * MIX, counts)
        owner = np.repeat(np.arange(len(order)), counts)
        starts = np.arange(len(keys)) + (first[order] - (np.cumsum(counts) - counts))[owner]
        at = np.flatnonzero(_again(keys, rows[order][owner], starts, keep_first))
        # Neighbouring repeated strings of one stretch make one span.
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(owner[at]) > 0)
        begins = np.flatnonzero(new)
        low, high = at[begins], at[np.append(begins[1:], len(at)) - 1] if len(at) else at
        return spans(rows[order[owner[low]]], starts[low], starts[high] + length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            sizes = pc.binary_length(table["stretch"])
            known = table.filter(pc.is_null(sizes))
            yield spans(*(known[c].combine_chunks() for c in ("row", "start", "end")))
            for kind, find in ((pc.equal(sizes, 0), single), (pc.greater(sizes, 0), shared)):
                chosen = table.filter(kind)
                if chosen.num_rows:
                    yield find(chosen)

    return run


def cut(data: bytes, spans: list[tuple[int, int]], whole_characters: bool) -> tuple[bytes, int, int]:
    """What is left of a UTF-8 text without the spans, the bytes removed, and in how many runs."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    kept, at = [], 0
    removed = runs = 0
    for start, end in merged:
        if whole_characters:  # a character that is cut in two stays
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
        if start < end:
            kept.append(data[at:start])
            removed, runs, at = removed + end - start, runs + 1, end
    return b"".join([*kept, data[at:]]), removed, runs


def _cut(text: Column, spans: Column, whole_characters: bool) -> Column:
    @F.arrow_udf(KEPT)
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [
            cut(text.encode(), [(s["start"], s["end"]) for s in found.as_py() or ()], whole_characters)
            for text, found in zip(each_text(texts), spans)
        ]
        columns = zip(*out) if out else ((), (), ())
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["kept", "n_removed", "n_spans"])

    return run(text, spans)


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, text_col: str = "text", whole_characters: bool = False, keep_first: bool = False,
) -> DataFrame:
    """Documents with ``kept`` (UTF-8 bytes left), ``n_removed`` bytes and ``n_spans`` removed runs.

    All occurrences go, the first one too.  With ``keep_first`` one occurrence of each string stays;
    rows that are wholly equal then count as one row, and all of them keep what it keeps.  Otherwise
    they are repeats of one another.  Strings are judged on the texts as they came in.  With
    ``whole_characters`` no character is cut in two, so that ``kept`` is valid text.  A null text
    counts as empty.  Input columns with the names of the result are replaced.
    """
    if length < 48:
        raise ValueError("length must be at least 48")
    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    numbered = docs.select(F.xxhash64(*columns).alias("_row"), *columns)
    texts = numbered.select(F.col("_row").alias("row"), F.col(text_col).alias("text"))
    blocks = texts.mapInArrow(_blocks(length), "row long, at int, block long")
    twice = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    wanted = blocks.join(twice.repartition("n", "block"), "block").groupBy(F.col("row").alias("_row")).agg(
        F.collect_set("at").alias("_wanted"), F.collect_set(F.when(F.col("n") > CROWDED, F.col("at"))).alias("_crowded")
    )
    # Both joins take all columns, so that Spark shuffles the texts once and reads them twice.
    marked = numbered.join(wanted, "_row", "left")
    if keep_first:  # what a task sends first is then the first occurrence that it knows
        marked = marked.sortWithinPartitions("_row")
    spans = (
        marked.mapInArrow(_suffixes(length, text_col, keep_first), "row long, start long, end long, lead binary, stretch binary")
        .repartitionByRange("lead").sortWithinPartitions("lead")
        .mapInArrow(_repeats(length, keep_first), "row long, start long, end long")
        .groupBy(F.col("row").alias("_at")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    joined = numbered.join(spans, F.col("_row") == F.col("_at"), "left")
    cleaned = joined.select(*columns, _cut(F.col(text_col), F.col("_spans"), whole_characters).alias("_cut"))
    return cleaned.select(*columns, "_cut.kept", "_cut.n_removed", "_cut.n_spans")
