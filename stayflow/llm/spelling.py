"""Spelling variants of words, found with products of letter-count matrices.

Two words are near if one inserted, deleted or replaced letter makes one of the other.  Such an edit
moves the vector of letter counts by a squared distance of two at most.  Words are therefore put
into blocks by length and by how many of their letters fall into each of a few sets; an edit leads
to the same block or to one of its neighbours.  At each block NumPy multiplies the count matrices of
the words that are at home there and of those that visit it, which gives all squared distances at
once; the pairs at most two apart are then compared letter by letter.

A block with very many words is cut into tiles; its visitors go to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.session import ensure_shared_root

SETS = 6
# Letters are counted in this many columns; letters that share one only bring words closer.
COLUMNS = 96
TILE = 2048
CELLS = 1 << 22
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VISIT = pa.schema([("block", pa.string()), ("home", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of at least ``least`` Latin letters, with A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, UPPER, LOWER))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word at its own block and at the neighbours that it visits.

    Of two neighbouring blocks one visits the other: the shorter words the longer ones, and among
    words of one length those with more letters in later sets.
    """
    for batch in batches:
        rows = []
        for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
            counts = np.bincount(np.array([word]).view(np.uint32) % SETS, minlength=SETS).tolist()
            blocks = [(counts, True)]
            for i in range(SETS):
                blocks.append(([c + (k == i) for k, c in enumerate(counts)], False))
                if counts[i]:
                    blocks += [([c + (k == j) - (k == i) for k, c in enumerate(counts)], False) for j in range(i)]
            rows += [(",".join(map(str, b)), home, word, n) for b, home in blocks]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), VISIT.types)), schema=VISIT) if rows else VISIT.empty_table().to_batches()[0]


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _counts(codes: np.ndarray) -> np.ndarray:
    cells = codes % COLUMNS + np.arange(len(codes))[:, None] * COLUMNS
    return np.bincount(cells.ravel(), minlength=len(codes) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` are one edit from the same row of ``b``, whose words are as long or longer by one."""
    width = a.shape[1]
    if b.shape[1] == width:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= width


def near_pairs(visitors: list[str], homes: list[str]) -> Iterator[tuple[int, int]]:
    """Places of words one edit apart; all visitors are equally long, all homes too and at most one longer."""
    step = max(1, min(TILE, CELLS // len(homes[0])))
    for low in range(0, len(visitors), step):
        a = _codes(visitors[low : low + step])
        x = _counts(a)
        for left in range(0, len(homes), step):
            b = _codes(homes[left : left + step])
            y = _counts(b)
            apart = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
            i, j = np.nonzero(apart <= 2)
            for part in range(0, len(i), step):
                p, q = i[part : part + step], j[part : part + step]
                found = one_edit(a[p], b[q])
                yield from zip((p[found] + low).tolist(), (q[found] + left).tolist())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, in both directions; rows come sorted by tile, those at home first."""
    tile, homes = None, {}

    for batch in batches:
        rows: list[tuple[str, str, int]] = []

        def match(visitors: dict[str, int], others: dict[str, int], once: bool = False) -> None:
            words, known = list(visitors), list(others)
            for i, j in near_pairs(words, known):
                if not once or i < j:
                    rows.append((words[i], known[j], others[known[j]]))
                    rows.append((known[j], words[i], visitors[words[i]]))

        keys = list(zip(batch["block"].to_pylist(), batch["tile"].to_pylist(), batch["home"].to_pylist()))
        words, sizes = batch["word"].to_pylist(), batch["n"].to_pylist()
        starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            block, number, home = keys[start]
            if (block, number) != tile:
                tile, homes = (block, number), {}
            arrived = dict(zip(words[start:end], sizes[start:end]))
            if home:  # a tile may go on in the next batch
                if homes:
                    match(arrived, homes)
                match(arrived, arrived, once=True)
                homes.update(arrived)
            elif homes:
                for length in {len(w) for w in arrived}:
                    match({w: n for w, n in arrived.items() if len(w) == length}, homes)
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), NEAR.types)), schema=NEAR)


def near_words(counted: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words one edit apart, in both directions.

    ``counted`` holds distinct, non-null words and their counts ``n``.
    """
    visits = counted.mapInArrow(_visits, "block string, home boolean, word string, n long")
    sizes = visits.where("home").groupBy("block").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles"))
    # Words at home also visit the later tiles of their block.
    tiles = F.sequence(F.when(F.col("home"), own).otherwise(F.lit(0).cast("long")), F.col("tiles") - 1)
    sent = visits.join(sizes, "block").select("block", F.explode(tiles).alias("tile"), (F.col("home") & (F.col("tile") == own)).alias("home"), "word", "n")
    ordered = sent.repartition("block", "tile").sortWithinPartitions("block", "tile", F.desc("home"))
    return ordered.mapInArrow(_compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that is long and frequent enough.

    ``words`` has a row for each occurrence of a ``word``; nulls are left out.  ``form`` is the most
    frequent near word (ties: the first in code-point order) if it occurs at least ``times`` as
    often, else null.  ``root`` is where the forms lead in the end, the word itself if it has none.
    """
    if times < 2:
        raise ValueError("a form has to be at least twice as frequent")
    ensure_shared_root(words.sparkSession)
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = counted.where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left").withColumn("_taken", -F.col("best.n") >= times * F.col("n"))
    forms = joined.select(
        "word", F.when(F.col("_taken"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("_taken"), -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    # Counts grow tenfold at least from form to form, so chains are short; each round doubles the way.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots, reached, longest = forms.where("form is not null").select("word", F.col("form").alias("root")), 1, 0
    while times ** (longest + 1) * least_count <= most:
        longest += 1
    while reached < longest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        reached *= 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
