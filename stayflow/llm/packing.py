"""Training sequences by power-of-two decomposition of tokenized documents.

A document of n tokens is cut into pieces of the longest sequence length and, for the rest,
into one piece for each bit of its length.  Every piece is a sequence of its own whose length
is a power of two, so no sequence crosses documents and none needs padding.  Sequences of equal
length share a bucket; a trainer takes each batch from one bucket.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from stayflow.llm.batches import each_text

# How byte-level vocabularies of this kind split texts before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The split pattern's engine overflows its stack at about a million blanks before a word.  Longer runs
# than this one are cut where the pattern cuts them: before their last blank.
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(f"(?<!{BLANK}){BLANK}{{50000,}}+")

PIECES = ArrayType(StructType([
    StructField("start", LongType()), StructField("length", LongType()),
    StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
]))


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """One tokenizer per worker process and vocabulary; control strings in texts are plain text."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


def read_ranks(path: str) -> bytes:
    """A rank file's bytes, which travel to the executors with the function that uses them."""
    with open(path, "rb") as f:
        return f.read()


def encode(tokens: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text of any length."""
    ids: list[int] = []
    at = 0
    for run in LONG_BLANK.finditer(text):
        if run.end() == len(text):  # the pattern takes a run at the end as a whole
            break
        ids += tokens.encode_ordinary(text[at : run.start()]) + tokens.encode_ordinary(text[run.start() : run.end() - 1])
        at = run.end() - 1
    return ids + tokens.encode_ordinary(text[at:])


def tokenize(text: Column, ranks: bytes, end_id: int) -> Column:
    """Packed ids of a text column, each document closed by ``end_id`` (all there is of a null text)."""

    @F.arrow_udf(BinaryType())
    def run(texts: pa.Array) -> pa.Array:
        tokens = tokenizer(ranks)
        return pa.array([np.array([*encode(tokens, t), end_id], "<u4").tobytes() for t in each_text(texts)], pa.binary())

    return run(text)


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: full sequences, then falling powers of two."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start = len(pieces) * longest
    while start < n:
        length = 1 << (n - start).bit_length() - 1
        pieces.append((start, length))
        start += length
    return pieces


@F.arrow_udf(PIECES)
def _cut(ids: pa.Array, longest: pa.Array) -> pa.Array:
    def rows():
        for packed, most in zip(ids.to_pylist(), longest.to_pylist()):
            packed = packed or b""
            yield [
                {"start": s, "length": n, "ids": packed[4 * s : 4 * (s + n)], "doc_tokens": len(packed) // 4}
                for s, n in binary_pieces(len(packed) // 4, most)
            ]

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]))
    return pa.array(rows(), kind)


def pack(docs: DataFrame, ids: str = "ids", longest: int = 1024) -> DataFrame:
    """Replace the packed ids of each document by its sequences, one row each.

    Adds ``start`` (the document's tokens before the sequence), ``length``,
    ``doc_tokens`` (all of the document's), ``bucket`` (the power of two) and ``sequence_id``, which is unique within one run's result.  ``longest``
    has to be a power of two.  A document without any ids has no sequences.  Input columns with
    these names are replaced.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    made = {ids, "start", "length", "doc_tokens", "bucket", "sequence_id"}
    rest = [c for c in docs.columns if c not in made]
    pieces = docs.select(*rest, F.explode(_cut(F.col(ids), F.lit(longest))).alias("piece"))
    return pieces.select(
        *rest, "piece.start", "piece.length", F.col("piece.ids").alias(ids), "piece.doc_tokens",
        F.log2("piece.length").cast("int").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with one folder for each length, from which batches are read."""
    sequences.write.partitionBy("bucket").parquet(path)
