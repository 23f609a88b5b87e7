"""Ready-made corpus jobs taking ``(spark, folder)`` over a folder of Parquet tables.

Large results (ids, texts) are returned as digests here; the operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import (
    chat_format,
    exact_topk,
    fingerprints,
    language_id,
    merkle,
    packing,
    piece_codec,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
    url_filters,
)
from stayflow.llm.batches import short_batches
from stayflow.session import ensure_shared_root, new_workspace

SHARDS = 16
URL_RULES = (
    url_filters.Rule("allow", "org/"),
    url_filters.Rule("block", "example.org/es/"),
    url_filters.Rule("block", "example.org/en/1"),
    url_filters.Rule("allow", "com/fr/"),
    url_filters.Rule("block", "com/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike texts are.

    ``rows`` has ``doc_id``, ``text``, its ``edited`` version and ``following``, the text of the next
    document; the text is compared with both.
    """
    prints = rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(fingerprints.fingerprint(F.col(c)).alias(name) for c, name in (
            ("text", "fingerprint"), ("edited", "edited_fingerprint"), ("following", "_following"),
        )),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("_following")).alias("near_next"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth one, by exact whole-number scores."""
    whole = exact_topk.whole_components(F.col("embedding"), 256)
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whole.alias("embedding"))
    return exact_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the texts decoded from them."""
    model = piece_codec.read_model(tokenizer_file("piece_bpe_32k.model"))
    ids = table(spark, data_dir, "documents").select("doc_id", piece_codec.encode(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(piece_codec.decode(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that a fourth of the documents is kept from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def pack(docs: DataFrame) -> DataFrame:
    """Sequences of at most 1024 tokens, with their ids."""
    ranks = packing.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = docs.select("doc_id", packing.tokenize(F.col("text"), ranks, end_id=0).alias("ids"))
    return packing.pack(ids, longest=1024)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of power-of-two lengths, with digests of their ids."""
    return pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket",
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages, from the rules and from hosts' shares of poor or toxic pages.

    A page's label is that of the document with its id; many pages have none.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    labels = table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    outcomes = pages.join(labels, "page_id").select(url_filters.host_of(F.col("url")).alias("host"), "bad")
    return url_filters.judge_urls(pages, outcomes, URL_RULES)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = sharding.number_rows(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), words=3)
    return groups.select("doc_id", fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (rows of turns) in the training format, told by what can be read back from it."""
    formatted = chat_format.format_records(chat_format.records_of_turns(rows), "conv_id")
    turns, learned = chat_format.read_turns(F.col("formatted")), chat_format.read_learned(F.col("formatted"), F.col("loss_mask"))
    read = formatted.select("conv_id", "layout", "formatted", turns.alias("turns"), learned.alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def check_copies(rows: DataFrame) -> DataFrame:
    """Manifest of documents, and whether a received copy of each still leads to its root.

    ``rows`` has the columns of documents and a struct ``received`` with those of the copy.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = rows.select(
        "doc_id", "lang", merkle.leaf_hash(*map(F.col, fields)).alias("leaf"),
        merkle.leaf_hash(*(F.col(f"received.{c}") for c in fields)).alias("_received"),
    )
    witnessed = merkle.build_manifest(leaves, "leaf", "lang", ["doc_id"])
    siblings = F.array_join(F.transform("witness", lambda s: F.concat(s["left"], s["right"])), "")
    return witnessed.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        merkle.fold(F.col("_received"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to files in the shared folder and read back from them."""
    docs = table(spark, data_dir, "documents")
    ensure_shared_root(spark)
    folder = new_workspace(spark, "tokens")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    token_files.write_tokens(docs.select("doc_id", token_files.tokenize(F.col("text"), vocabulary, end_id=2).alias("ids")), folder)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
