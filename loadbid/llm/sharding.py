"""Reproducible shuffling of a corpus into shards of equal row counts.

A keyed Feistel network permutes the row numbers 0 to n - 1. It permutes a power
of four; values from n on are permuted again until they fall below n (cycle
walking). Shard and slot follow from the permuted number, so the place of any row,
and the row at any place, can be computed without the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.llm.numbering import global_row_numbers
from loadbid.llm.words import mix

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The permuted place of each number in [0, total), or with `inverse` the number at each place."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], dtype=np.uint64)))
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 20_240_101) -> DataFrame:
    """`(doc_id, size, text_crc32, law, shard, slot, grown_shard)` for every row of `docs` (doc_id, text).

    size is the text's UTF-8 bytes plus 1; null texts count as empty. Rows are
    numbered by doc_id (null first), then by checksum and size; law is `rows`:
    the shards' row counts differ by one at most. Slots run from 0 without gaps.
    grown_shard is null, since another shard count moves most rows.
    Needs a checkpoint directory.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).checkpoint()
    total = slim.count()

    @F.pandas_udf("long")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in numbers:
            yield pd.Series(permute(part.to_numpy(), total, seed))

    placed = global_row_numbers(slim, "doc_id", "text_crc32", "size").withColumn("_to", place("row_number"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("_to") % shards).cast("int").alias("shard"), F.floor(F.col("_to") / shards).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
