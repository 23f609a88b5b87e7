"""Token files: exact round trips, single documents, damaged files."""

from __future__ import annotations

import random
import tempfile
from glob import glob

import numpy as np
import pyarrow.fs
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayflow.llm import jobs, token_files

TEXTS = ["a", "", None, "It's  THE end\n\n of 42 <|endoftext|> tests", "a\x1cb\u00a0c\u2003d\x85e \u0301x e\u0301 don't'll", "naïve ŒUVRE ½² 日本語 " * 300, " " * 300_000, "word " * 60_000 + "x" * 50_000]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"


def vocabulary() -> str:
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_come_back_in_order(spark):
    docs = spark.createDataFrame([(7 * i - 9, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    packed = docs.select("doc_id", token_files.tokenize(F.col("text"), vocabulary(), end_id=2).alias("ids"))
    path = folder()
    token_files.write_tokens(packed, path)
    found = sorted(token_files.read_tokens(spark, path).collect())

    plain = Tokenizer.from_str(vocabulary())
    plain.encode_special_tokens = True
    start = 0
    assert len(found) == len(TEXTS)
    for i, (text, row) in enumerate(zip(TEXTS, found)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (7 * i - 9, start, ids)
        start += len(ids)


def test_words_have_the_ids_of_the_tokenizer():
    """Made-up words of letters, digits, signs and apostrophes, in and beyond the plain characters."""
    encoder = token_files.WordEncoder(vocabulary())
    draw = random.Random(3)
    for _ in range(20_000):
        word = "".join(draw.choices("ab'stmdrevl09.,!$<|> éßÿ÷×Éñ\x01\x7f\n²½ſK", k=draw.randint(1, 9)))
        ids = encoder.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == ids, word


def test_plain_words_are_merged_without_the_whole_tokenizer():
    encoder = token_files.WordEncoder(vocabulary())
    text = "It's 42 made-up, naïve words: " + "x" * token_files.SHORT + " and It's"
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def packed_rows(spark, rows):
    return spark.createDataFrame([(k, bytearray(np.array(v, "<u4").tobytes()) if v is not None else None) for k, v in rows], "doc_id long, ids binary")


def test_missing_and_repeated_ids_are_kept(spark):
    rows = [(None, [1, 2]), (5, [3]), (5, [3]), (5, []), (2**40, None), (-1, [70_000])]
    path = folder()
    token_files.write_tokens(packed_rows(spark, rows).repartition(4), path)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: (r.start, len(r.ids)))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == sorted(((k, v or []) for k, v in rows), key=str)
    assert got[0] == (None, [1, 2]) and got[1] == (-1, [70_000])
    wanted = token_files.read_tokens(spark, path, wanted={5, 99}).collect()
    assert sorted(bytes(r.ids) for r in wanted) == [b"", b"\x03\0\0\0", b"\x03\0\0\0"]


def test_an_empty_table_gives_no_rows(spark):
    path = folder()
    token_files.write_tokens(packed_rows(spark, []), path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_only_wanted_frames_are_read_and_damage_is_found(spark):
    path, partitions = folder(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # one file
    try:
        token_files.write_tokens(packed_rows(spark, [(i, range(i, i + 2000)) for i in range(3)]), path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    (name,) = glob(f"{path}/files/*.zst")
    with open(name, "r+b") as f:  # damage the first document's frame on purpose
        f.seek(40)
        f.write(b"\xff" * 8)
    with pyarrow.fs.LocalFileSystem().open_input_file(name) as data:
        assert [(k, start, len(ids)) for k, start, ids in token_files.read_frames(data, {2})] == [(2, 4000, 8000)]
        with pytest.raises(token_files.DamagedFile):
            list(token_files.read_frames(data))
