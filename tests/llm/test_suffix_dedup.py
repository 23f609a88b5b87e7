"""Removal of repeated passages against a count of every string."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayflow.llm import suffix_dedup
from stayflow.llm.suffix_dedup import cut, remove_repeats

LENGTH = 120


def without_repeats(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


def made_up_texts() -> list[str | None]:
    """Random words with shared passages of many lengths, copies, periodic and odd texts."""
    rnd = random.Random(7)

    def words(n: int) -> str:
        return "".join(rnd.choice("abcdefgé ") for _ in range(n))

    shared = [words(n) for n in (100, 119, 120, 121, 200, 400, 900)]
    texts = ["".join(rnd.choice([words(rnd.randrange(300)), rnd.choice(shared)]) for _ in range(rnd.randrange(1, 6))) for _ in range(60)]
    texts += [shared[5][50:300] + words(40), shared[5][:180] + words(40) + shared[5][100:], words(30) + shared[6][300:]]
    texts += [None, "", "a", "x" * 119, "y" * 120, "z" * 121, "ab" * 500, "abc " * 300, texts[3], texts[3], words(20_000)]
    return texts


@pytest.mark.parametrize(("partitions", "crowded"), [(1, 1024), (5, 1024), (1, 1), (5, 3)])
def test_equals_a_count_of_every_string(spark, monkeypatch, partitions, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs, LENGTH).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts, LENGTH)


def without_later_ones(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    """What is left if the first occurrence of each string stays, for texts by the order of their rows."""
    seen: set[bytes] = set()
    out = {}
    for row, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        out[row] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize(("length", "partitions", "crowded"), [(120, 1, 1024), (48, 5, 1024), (200, 5, 3)])
def test_one_occurrence_can_stay(spark, monkeypatch, length, partitions, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").repartition(partitions)
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64("doc_id", "text")).collect()}
    found = {order[r.doc_id]: bytes(r.kept) for r in remove_repeats(docs, length, keep_first=True).collect()}
    assert found == without_later_ones({order[i]: t for i, t in enumerate(made_up_texts())}, length)


def test_equal_rows_keep_what_one_of_them_keeps(spark):
    text = made_up_texts()[-1][:300]
    docs = spark.createDataFrame([(1, text)] * 5 + [(2, text + "?")] * 2, "doc_id long, text string").repartition(2)
    left = [(r.doc_id, len(r.kept)) for r in remove_repeats(docs, LENGTH, keep_first=True).collect()]
    assert sorted(left) in ([(1, len(text.encode()))] * 5 + [(2, 1)] * 2, [(1, 0)] * 5 + [(2, len(text.encode()) + 1)] * 2)


def test_memory_does_not_grow_with_a_bucket():
    """A bucket of ten times the size is worked through in chunks of the same size."""
    rnd = random.Random(5)

    def peak(blocks: int) -> int:
        def batches():
            for lead in range(blocks):  # four equal stretches behind each block
                stretch = rnd.randbytes(500)
                rows = [(4 * lead + i, 0, 500, lead.to_bytes(104, "big"), stretch) for i in range(4)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), suffix_dedup.SUFFIX.types)), schema=suffix_dedup.SUFFIX)

        tracemalloc.start()
        found = sum(b.num_rows for b in suffix_dedup._repeats(400, False)(batches()))
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == 4 * blocks
        return top

    assert peak(20_000) < 1.3 * peak(2_000)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = made_up_texts()[-1][:300]
    rows = [(None, text, 5), (None, text, 5), (1, "short", 6)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept long"), LENGTH).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in out) == [(0, b""), (0, b""), (1, b"short")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), LENGTH).count() == 0


def test_whole_characters_stay():
    data = "aéb".encode()
    assert cut(data, [(0, 2)], True) == ("éb".encode(), 1, 1)
    assert cut(data, [(2, 4)], True) == ("aé".encode(), 1, 1)
    assert cut(data, [(0, 2)], False) == (data[2:], 2, 1)
