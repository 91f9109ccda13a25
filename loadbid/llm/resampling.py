"""Importance resampling: draws documents whose words are distributed like those of target texts.

Words are hashed into buckets and counted over all documents and over the target texts. A
bucket's gain is the scaled log ratio of its two frequencies, and a document's
weight is the mean gain of its words. With Gumbel noise added, the highest scores are a draw
without replacement in proportion to the weights. The noise follows from the document's id,
so reruns agree.

The draw does not sort all documents. The lowest score that still gets in is found by
quickselect: random pivots split the keys, exact counts tell on which side the wanted
place lies, and only the winners are sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadbid.llm.numbering import global_row_numbers
from loadbid.llm.words import PLAIN, slices_of

PIECE_BYTES = 1 << 20


def word_buckets(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to `longest` plain words of a text, a piece of the text at a time."""
    plain, start, before = text.translate(PLAIN.tobytes()), 0, []
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE_BYTES)
        stop = len(plain) if stop < 0 else stop
        words = before + plain[start:stop].split()
        for length in range(1, longest + 1):
            first = max(0, len(before) - length + 1)  # earlier runs belong to the piece before
            runs = words[first:] if length == 1 else [
                b" ".join(words[k: k + length]) for k in range(first, len(words) - length + 1)]
            yield np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % buckets
        start, before = stop, words[len(words) - longest + 1:] if longest > 1 else []


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").fill_null("").cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all `texts` (text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for whole in batches:
            for batch in slices_of(whole, "text"):
                for text in _texts(batch):
                    for found in word_buckets(text, longest, buckets):
                        total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's frequency in the target and in the corpus, in thousandths, rounded down."""
    size = len(corpus)
    over, under = (target + 1.0) * (corpus.sum() + size), (corpus + 1.0) * (target.sum() + size)
    return np.floor(1000 * np.log(over / under)).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """`docs` (text, other columns) with n_features, the number of word runs, and weight, their mean gain.

    `target` (text) holds the texts that the draw should resemble. Documents without words weigh 0.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))
    plain = docs.drop("n_features", "weight")
    schema = StructType([*plain.schema, StructField("n_features", LongType()), StructField("weight", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                sizes, sums = np.zeros((2, batch.num_rows), dtype=np.int64)
                for k, text in enumerate(_texts(batch)):
                    for found in word_buckets(text, longest, buckets):
                        sizes[k] += len(found)
                        sums[k] += gains.value[found].sum()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))], names=schema.names)

    return plain.mapInArrow(run, schema)


def gumbel_noise(ids: Column, seed: int) -> Column:
    """Noise of a standard Gumbel distribution in thousandths, rounded down; the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), ids.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_smallest(rows: DataFrame, key: list[str], k: int, pivots: int = 15) -> tuple:
    """The k-th smallest key (from 1) of `rows`, ordered by the columns of `key`; keys may repeat.

    Each turn draws random keys among those still open and counts how many lie below and on each.
    The open range shrinks by about the number of pivots a turn. Needs 1 <= k <= the number of rows.
    """
    own, left, turn = F.struct(*key), rows.select(*key), 0
    while True:
        drawn = sorted({tuple(row) for row in left.orderBy(F.rand(turn)).limit(pivots).collect()})
        values = [F.struct(*(F.lit(v).alias(c) for v, c in zip(pivot, key, strict=True))) for pivot in drawn]
        counts = left.agg(*(F.count_if(own < v) for v in values), *(F.count_if(own == v) for v in values)).first()
        below, equal = counts[: len(drawn)], counts[len(drawn):]
        ends = [b + e for b, e in zip(below, equal, strict=True)]
        at = next((i for i, end in enumerate(ends) if end >= k), len(drawn))  # the first pivot not below the wanted key
        if at < len(drawn):
            if below[at] < k:
                return drawn[at]
            left = left.where(own < values[at])
        if at:
            left, k = left.where(own > values[at - 1]), k - ends[at - 1]
        turn += 1


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
    longest: int = 1, buckets: int = 10_000,
) -> DataFrame:
    """`(doc_id, n_features, weight, score, rank)` for every row of `docs` (doc_id, text).

    Draws `percent` % (rounded down) of the documents with at least `min_words` word runs. rank counts
    the drawn ones from 1, the highest score first and of equal scores the smaller doc_id; it is
    null for all others. Null and empty texts have no words and are never drawn. A row without doc_id has no
    score and no rank. Each of several rows with one doc_id counts. Needs a checkpoint directory.
    """
    weighed = importance_weights(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), target, longest, buckets)
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (-F.col("weight") - gumbel_noise(F.col("doc_id"), seed)).alias("_place"),
    ).checkpoint()
    able = (F.col("n_features") >= min_words) & F.col("doc_id").isNotNull()
    drawn = percent * scored.where(able).count() // 100
    plain = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*plain, F.lit(None).cast("long").alias("rank"))
    last = kth_smallest(scored.where(able), ["_place", "doc_id"], drawn)
    wins = able & (F.struct("_place", "doc_id") <= F.struct(F.lit(last[0]).alias("_place"), F.lit(last[1]).alias("doc_id")))
    # Rows that repeat the last key come behind it and get no rank.
    ranked = global_row_numbers(scored.where(wins), "_place", "doc_id", "n_features", name="rank")
    return ranked.select(*plain, F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank")).unionByName(
        scored.where(~wins).select(*plain, F.lit(None).cast("long").alias("rank")))
