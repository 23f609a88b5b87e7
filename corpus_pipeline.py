"""From raw documents to packed training sequences.

Every stage takes all documents that the one before it kept.  Stages are written as tables, so
each reads its input from storage and a failed run loses no more than its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import jobs, language_id, simhash, suffix_dedup
from stayflow.llm.batches import short_batches
from stayflow.session import ensure_shared_root, new_workspace

# Below this mean probability a document's language stays unclear.
LEAST_SCORE = 0.4
# Bytes of a passage that is worth removing: about fifty short words.
PASSAGE = 240


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters or with no clear language; fill in missing languages.

    If no document has a language, there is none to learn: all with letters stay, without a language.
    """
    short_batches(spark)
    network = language_id.fit(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.identify(F.col("text"), network))
    kept = found.where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, null ids last.

    Ids may be missing or occur twice, so rows are told apart by a hash of all their columns.
    """
    short_batches(spark)
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = simhash.near_duplicates(rows, words=3, id_col="_row", more=["doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each passage that documents share and cut the others.

    What is left of a document stays, even if nothing is.
    """
    short_batches(spark)
    cleaned = suffix_dedup.remove_repeats(docs, PASSAGE, whole_characters=True, keep_first=True)
    cleaned = cleaned.withColumn("text", F.col("kept").cast("string"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths, each with its token ids."""
    short_batches(spark)
    return jobs.pack(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the tables stay in the shared folder."""
    ensure_shared_root(spark)
    folder = new_workspace(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
