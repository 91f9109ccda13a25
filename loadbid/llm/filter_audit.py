"""How document filters interact: what each removes when they run in any order.

Words are encoded by one dictionary for the whole corpus. Slices of the corpus become sparse
document-term matrices in compressed row form, whose row sums and nonzero counts are the
documents' words and distinct words. With the other filters' outcomes each document is one
bit pattern. Patterns are counted by part of the corpus, and all orders of the filters are
worked out on these few counts.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.llm.words import CASED_CODES, hash_spans, mix, slices_of, text_buffer, word_bounds

SLICE_BYTES = 8 << 20
FILTERS = "ABCDE"
CAPITALS, MARKS, CONTINUED = (np.zeros(256, dtype=bool) for _ in range(3))
CAPITALS[65:91] = True
MARKS[list(b"#$%&*|")] = True
CONTINUED[128:192] = True  # bytes within a character


@dataclasses.dataclass
class TermMatrix:
    """Rows of documents: row k has the words `terms` and their `counts` from `starts[k]` to `starts[k + 1]`."""

    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(self.counts)))[self.starts])

    def nonzeros(self) -> np.ndarray:
        return np.diff(self.starts)


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, version: int) -> np.ndarray:
    """Dictionary id of each word; every version of the dictionary gives other ids."""
    return mix(hash_spans(data, starts, ends, CASED_CODES) + np.uint64(version))


def term_matrix(data: np.ndarray, offsets: np.ndarray, version: int) -> TermMatrix:
    """The matrix of the texts that `offsets` cut from `data`."""
    starts, ends, firsts = word_bounds(data, offsets)
    ids = word_ids(data, starts, ends, version)
    for low, high in itertools.pairwise(firsts):
        ids[low:high].sort()
    fresh = np.ones(len(ids) + 1, dtype=bool)
    fresh[1:-1] = ids[1:] != ids[:-1]
    fresh[firsts] = True
    begins = np.flatnonzero(fresh)
    return TermMatrix(np.searchsorted(begins, firsts), ids[begins[:-1]], np.diff(begins))


def dictionary(docs: DataFrame, version: int) -> DataFrame:
    """`(id, word)` of every distinct word of `docs` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text", SLICE_BYTES):
                data, offsets = text_buffer(batch.column("text"))
                starts, ends, _ = word_bounds(data, offsets)
                ids, at = np.unique(word_ids(data, starts, ends, version), return_index=True)
                words = [data[a:b].tobytes() for a, b in zip(starts[at], ends[at], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(words, pa.binary())], names=["id", "word"])

    return docs.select("text").mapInArrow(run, "id long, word binary").distinct()


def dictionary_version(docs: DataFrame) -> int:
    """The first version of the dictionary in which no two words of `docs` share an id."""
    return next(v for v in itertools.count() if dictionary(docs, v).groupBy("id").count().where("count > 1").isEmpty())


def text_filters(
    docs: DataFrame, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3,
) -> DataFrame:
    """`docs` (doc_id, lang, text) as (doc_id, part, digest, fails): bits of the filters that a document fails.

    A (1): fewer than `min_words` words. B (2): distinct words under `distinct_percent` % of all. C (4):
    capitals A to Z over `capital_percent` % of the characters. D (8): one of #$%&*|. Null texts count as empty,
    and a null lang as an empty one. digest is equal for equal texts only.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    version = dictionary_version(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text", SLICE_BYTES):
                data, offsets = text_buffer(batch.column("text"))
                matrix = term_matrix(data, offsets, version)
                count = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets])  # noqa: B023, E731
                words, distinct = matrix.row_sums(), matrix.nonzeros()
                failed = [
                    words < min_words, 100 * distinct < distinct_percent * words,
                    100 * count(CAPITALS) > capital_percent * (np.diff(offsets) - count(CONTINUED)), count(MARKS) > 0]
                bits = sum(f.astype(np.int32) << k for k, f in enumerate(failed))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "part", "digest")), pa.array(bits, pa.int32())],
                    names=["doc_id", "part", "digest", "fails"])

    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        run, "doc_id long, part string, digest binary, fails int")


def with_copies(flagged: DataFrame) -> DataFrame:
    """Sets bit E (16) of documents whose text a smaller doc_id has too; rows without doc_id never fail it."""
    first = flagged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    copy = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    # Joined by doc_id as well, a text with many copies is spread over all tasks.
    return flagged.join(first, ["doc_id", "digest"], "left").withColumn(
        "fails", F.col("fails").bitwiseOR(F.when(copy, 16).otherwise(0))).drop("digest", "_first")


def order_steps(filters: str = FILTERS) -> list[dict]:
    """Every step of every order of the filters, with the bits of its own filter and of those before it."""
    bit = {letter: 1 << k for k, letter in enumerate(filters)}
    return [
        {"filter_order": "".join(order), "step": k + 1, "own": bit[letter], "before": sum(bit[x] for x in order[:k])}
        for order in itertools.permutations(filters) for k, letter in enumerate(order)]


def audit_filters(flagged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does, by part.

    `flagged` has part, fails (bit k for filter k), good and toxic (0 or 1). Returns part, filter_order, step, and
    counts of documents: kept after the step, removed by it, redundant (they fail it but are gone already),
    unique_fails (they fail nothing else), good_lost and toxic_lost among the removed, and shapley: what the
    filter removes over all orders together.
    """
    cells = flagged.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    steps = F.from_json(F.lit(json.dumps(order_steps(filters))), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    caught, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    share = F.lit(math.factorial(len(filters))) / F.bit_count("fails")  # of all orders, so many meet this filter first
    return cells.select("*", F.inline(steps)).groupBy("part", "filter_order", "step").agg(
        total(fails.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"), total(caught & ~gone).alias("removed"),
        total(caught & gone).alias("redundant"), total(fails == own).alias("unique_fails"),
        total(caught & ~gone, "good").alias("good_lost"), total(caught & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(caught, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"))


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all five filters over `docs` (doc_id, lang, text), with `labels` (doc_id, quality, toxic).

    A document is good or toxic if any of its labels says so. Each of several rows with one doc_id counts. Needs
    a checkpoint directory.
    """
    said = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    flagged = text_filters(docs).checkpoint()
    return audit_filters(with_copies(flagged.join(said, "doc_id", "left").fillna(0, ["good", "toxic"])))
