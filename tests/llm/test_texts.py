"""Fingerprints, tokenizers, packing and language identification."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayflow.llm import fingerprints, jobs, language_id, packing, piece_codec

# Made up: blanks in rows, control strings, characters without a piece, periodic and long texts.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a\n b", "\n\n  \n", "\x00\x01", "▁x▁▁", "</s><s> <0x41>",
    "<|endoftext|> x", "日本語 テスト", "😀 é́ Ａ①", "\u3000x\u00a0", "ab" * 3000, "a" * 5000, "don't we'll 's",
]


def mixed_texts(n: int) -> list[str]:
    rnd = random.Random(3)
    return ["".join(rnd.choice("ab e▁thi'sng.,\n\téß日😀1²") for _ in range(rnd.randrange(80))) for _ in range(n)]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.read_model(path)
    texts = ODD_TEXTS + mixed_texts(1500)
    ids = piece_codec.encode(F.col("text"), model)
    found = rows(spark, texts).select("doc_id", ids.alias("ids")).select("doc_id", "ids", piece_codec.decode(F.col("ids"), model).alias("text"))
    for r in found.collect():
        expected = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, texts[r.doc_id]
        assert r.text == library.decode(expected)


def test_decoding_any_ids_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.PieceCodec(piece_codec.read_model(path))
    rnd = random.Random(5)
    for _ in range(300):  # byte pieces in disorder give broken characters
        ids = [rnd.choice([0, 1, 2, rnd.randrange(3, 259), rnd.randrange(259, 32000)]) for _ in range(12)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_packed_pieces_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ODD_TEXTS + mixed_texts(500)
    ids = packing.tokenize(F.col("text"), packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), 0)
    docs = rows(spark, texts).select("doc_id", ids.alias("ids"), F.lit("x").alias("bucket"))
    sequences = packing.pack(docs, longest=64).orderBy("doc_id", "start").collect()
    whole: dict[int, list[int]] = {}
    for r in sequences:
        tokens = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(tokens) == 2**r.bucket <= 64
        whole[r.doc_id] += tokens
    assert len({r.sequence_id for r in sequences}) == len(sequences)
    assert all(whole[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts))


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 1_999_999 + " \u00a0x y", "\t " * 1_000_000, "ab" * 1_000_000, "x" + " " * 60_000 + "\n"])
def test_long_runs_are_encoded_like_the_library_does(text):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokens = packing.tokenizer(packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    assert packing.encode(tokens, text) == library.encode(text, add_special_tokens=False).ids


def test_longest_sequence_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, b"")], "doc_id long, ids binary"), longest=1000)


def test_buckets_are_stored_apart(spark, tmp_path):
    docs = spark.createDataFrame([(1, b"\0" * 4 * 5)], "doc_id long, ids binary")
    packing.write_buckets(packing.pack(docs), str(tmp_path / "buckets"))
    assert sorted(p.name for p in (tmp_path / "buckets").iterdir() if p.is_dir()) == ["bucket=0", "bucket=2"]


def test_span_hashes_find_equal_spans_and_common_extensions():
    rnd = random.Random(1)
    a = "".join(rnd.choice("abé") for _ in range(3000)) * 2
    b = "xyz" + a[100:900] + "!" + a[901:]
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    assert x.common_extension(100, y, 3) == 800 and x.common_extension(0, x, 3000) == 3000
    for _ in range(300):
        i, j, n = rnd.randrange(3000), rnd.randrange(3000), rnd.randrange(4)
        assert x.same(i, y, j, n) == (a[i : i + n] == b[j : j + n])


def test_fingerprints_tell_texts_apart_and_measure_likeness(spark):
    texts = [t or "" for t in ODD_TEXTS] + mixed_texts(500)
    prints = {t: fingerprints.fingerprint_text(t) for t in texts}
    assert len(set(prints.values())) == len(set(texts))
    rnd = random.Random(2)
    long = ["".join(rnd.choice("abcdefgh ") for _ in range(2000)) for _ in range(2)]
    like = lambda a, b: fingerprints.fingerprint_likeness(fingerprints.fingerprint_text(a), fingerprints.fingerprint_text(b))
    assert like(long[0], long[0]) == 1 and like(long[0], long[1]) < 0.05 and like("", "a") == 0
    assert like(long[0], long[0][:1000] + long[1][:1000]) == pytest.approx(0.5, abs=0.2)
    assert like(long[0], long[0][300:900] + "?" + long[0][1000:]) > 0.5
    column = rows(spark, texts[:30]).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    assert {r.doc_id: r.p for r in column.collect()} == {i: prints[t] for i, t in enumerate(texts[:30])}


def test_compare_versions(spark):
    rnd = random.Random(4)
    a, b = ("".join(rnd.choice("abcdefgh ") for _ in range(500)) for _ in range(2))
    made = [(1, a, a, b), (2, a, b, a), (3, "", "", "")]
    out = jobs.compare_versions(spark.createDataFrame(made, "doc_id long, text string, edited string, following string"))
    found = {r.doc_id: (r.n_chars, r.near_edited, r.near_next) for r in out.collect()}
    assert found[1][:2] == (500, 1) and found[1][2] < 0.1 and found[2][1] < 0.1 and found[2][2] == 1 and found[3] == (0, 1, 1)


def test_language_network_on_held_out_documents(spark, data_root):
    found = jobs.identify_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = jobs.table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang").where("lang is not null")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts_and_gradients(spark):
    texts = ["the cat and the dog " * 5, "der hund und die katze " * 5] * 20
    network = language_id.train(texts, ["en", "de"] * 20, epochs=8)
    odd = [None, "", "12 %$ \n", "the dog and the cat", "the " * 20_000]
    found = {r.doc_id: r.l for r in rows(spark, odd).select("doc_id", language_id.identify(F.col("text"), network).alias("l")).collect()}
    assert [found[i].lang for i in range(5)] == ["und", "und", "und", "en", "en"]
    assert [found[i].score for i in range(3)] == [0, 0, 0] and 0.5 < found[4].score <= 1

    rnd = np.random.default_rng(0)
    data = rnd.integers(0, 256, (5, 7))
    inputs, recurrent, pull = rnd.standard_normal((256, 9)), rnd.standard_normal((3, 9)), rnd.standard_normal((5, 7, 3))
    loss = lambda w: float((language_id.run_layer(data, inputs, w)[0] * pull).sum())
    _, steps = language_id.run_layer(data, inputs, recurrent)
    _, gradient = language_id.layer_gradients(data, recurrent, steps, pull)
    for at in ((0, 0), (1, 4), (2, 8)):
        step = np.zeros_like(recurrent)
        step[at] = 1e-2
        assert gradient[at] == pytest.approx((loss(recurrent + step) - loss(recurrent - step)) / 2e-2, rel=0.05, abs=0.02)


def test_signs_and_fractions_are_no_letters(spark):
    labelled = spark.createDataFrame([(1, "some words", "en"), (2, "andere Wörter", "de")], "doc_id long, text string, lang string")
    network = language_id.fit(labelled)
    found = rows(spark, ["² ½ 12", "x²", None]).select("doc_id", language_id.identify(F.col("text"), network)["lang"].alias("lang")).collect()
    assert {r.doc_id for r in found if r.lang == "und"} == {0, 2}
