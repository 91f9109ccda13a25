"""Corpus jobs over whole tables: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the tables as Parquet: documents (doc_id, text, lang, source,
n_chars), labels (doc_id, quality, toxic), benchmark (item_id, text) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid.llm import (
    bpe, contamination, filter_audit, fingerprints, language_model, licences, mixing, near_dedup, quality, resampling,
    sharding, toxicity,
)
from loadbid.plans.store import ensure_checkpoint_dir


# Rows that Spark hands to Python at once. Documents are long: the default of 10,000 would take much memory.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of `data_dir`, with the session set up for jobs over texts."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(ids: Column, folds: int) -> Column:
    """Fold of a document by a checksum of its id, the same in every run."""
    return F.crc32(ids.cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's group, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document, so that sources meet their weights."""
    words = F.size(quality.words_of(F.col("text")))
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), words)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document declares, if any."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether it is good enough to train on."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge_documents(read_table(spark, data_dir, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to.

    `tokenizer_dir` holds byte_bpe_50k.json; it defaults to the variable TOKENIZER_DIR.
    """
    definition = bpe.read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, definition, decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that toxicity may be learnt from: all but fold 2 of 4, which is held out."""
    return read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document. Fold 2 of 4 is held out: its labels are never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, training_labels(spark, data_dir))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a language model. Fold 0 of 10 is held out from its training."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_texts(docs, fold(F.col("doc_id"), 10) == 0)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how well they tell the copy from another text."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each language, in every order they can run in."""
    return filter_audit.audit_document_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to use words as the benchmark does."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaked_spans") > 0).alias("contaminated"))
