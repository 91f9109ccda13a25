"""Turns raw documents into an encoded training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept. All but the last return the columns of `docs`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid.llm import bpe, mixing, near_dedup, quality, toxicity
from loadbid.llm.queries import read_table, training_labels


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    packed = docs.select("doc_id", "text", F.struct("*").alias("_document"))
    return quality.judge_documents(packed, good).where("kept").select("_document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    model = toxicity.fit(docs, training_labels(spark, data_dir))
    scored = toxicity.score_documents(docs, model, score="_score", predicted="_toxic")
    return scored.where("_toxic = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Documents without words stay."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks: not at all, once or twice."""
    words = F.size(quality.words_of(F.col("text")))
    copies = mixing.mix_sources(docs, words).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("copies").alias("_copies"))
    wanted = docs.join(copies, "doc_id", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return wanted.where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs, definition, round_trip=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; each result is written to the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
