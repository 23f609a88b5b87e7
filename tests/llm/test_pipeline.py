"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stayflow.llm import language_id, packing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from pairs of id and text."""
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], COLUMNS)


def test_packed_sequences_hold_the_texts(spark):
    texts = {1: "A short text.", 2: "many words " * 700}
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer: tiktoken.Encoding = packing.tokenizer(ranks)
    found = dict.fromkeys(texts, "")
    for r in corpus_pipeline.packed(spark, documents(spark, texts.items()), "").orderBy("doc_id", "start").collect():
        found[r.doc_id] += tokenizer.decode(np.frombuffer(r.ids, "<u4").tolist())
    end = tokenizer.decode([0])
    assert found == {i: t + end for i, t in texts.items()}


def test_one_of_each_group_of_copies_stays(spark):
    words = [" ".join(f"{w}{i}" for i in range(200)) for w in "abcde"]
    # Made up: rows delivered twice, copies without an id, and an id that two different texts share.
    rows = [(1, words[0]), (1, words[0]), (None, words[0]), (2, words[1]), (3, words[1]), (None, words[2]), (None, words[2]), (4, words[3]), (4, words[4])]
    docs = documents(spark, rows).repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    expected = {(1, words[0]), (2, words[1]), (None, words[2]), (4, words[3]), (4, words[4])}
    for stage in (kept, corpus_pipeline.without_repeated_passages(spark, kept, "")):
        found = [(r.doc_id, r.text) for r in stage.collect()]
        assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, stage):
    assert stage(spark, documents(spark, []), "").collect() == []


def test_documents_stay_if_none_has_a_language(spark):
    docs = documents(spark, [(1, "some words"), (2, "12 %"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, None)]
    found = docs.select(language_id.identify(F.col("text"), language_id.fit(docs)).alias("l")).collect()
    assert [tuple(r.l) for r in found] == [("und", 0.0)] * 3
