"""Mixing document sources to target weights by entropy balancing.

Of all document rates that give a source its target number of words, entropy
balancing takes those closest to "every document once" in relative entropy. By
convex duality they are exponential in the document's size, with one multiplier
for each source, which Newton's method finds. Rates are then rounded to whole
copies so that each source's total stays within a short document of its target.

Documents of equal source and size share a rate, so the dual is solved on counts by size:
a source is one small table however many documents it has, and the sources' duals
are solved in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbid.llm.numbering import global_row_numbers


def source_targets(sources: DataFrame, weights: tuple[float, ...], total_share: float, cap: float) -> DataFrame:
    """`sources` (source, source_size) with the target of each.

    Sources in code point order, null last, take `weights` in turn and share
    `total_share` of all sizes. A target stops at `cap` times its source's size;
    what is cut off is shared out again by weight until no target is above.
    """
    numbered = global_row_numbers(sources, F.col("source").asc_nulls_last(), name="_rank")
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered.withColumn("_weight", F.get(table, (F.col("_rank") % len(weights)).cast("int"))).cache()
    limit = F.col("source_size") * F.lit(float(cap))
    level, previous = 0.0, None
    while level != previous:
        previous = level
        full = limit <= F.col("_weight") * level
        row = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("_weight"))),
        ).first()
        if row[0] and row[2]:
            level = max(level, (total_share * row[0] - (row[1] or 0.0)) / row[2])
    return weighed.withColumn("target", F.least(limit, F.col("_weight") * level)).drop("_rank", "_weight")


def balanced_rates(sizes: np.ndarray, counts: np.ndarray, target: float, cap: float) -> np.ndarray:
    """Rate of the documents of each size: exp(multiplier * size), at most `cap`, taking `target` words in all."""
    words = sizes * counts
    total = words.sum()
    if total == 0 or target >= cap * total:
        return np.full(len(sizes), cap if target > 0 else 0.0)
    if target <= 0:
        return np.zeros(len(sizes))
    scaled = sizes / (total / counts.sum())
    least = scaled[scaled > 0].min()
    low, high = min(0.0, np.log(target / total) / least), np.log(cap) / least
    multiplier = 0.0
    for _ in range(200):
        rates = np.minimum(np.exp(np.minimum(multiplier * scaled, np.log(cap))), cap)
        gap = (words * rates).sum() - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, multiplier) if gap > 0 else (multiplier, high)
        slope = (words * scaled * rates)[rates < cap].sum()
        step = multiplier - gap / slope if slope > 0 else np.inf
        multiplier = step if low < step < high else (low + high) / 2
    return rates


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """For each size, how many documents get one copy more than the whole part of their rate.

    Sizes are settled from the largest down; each makes up for what the ones
    before it took too much or too little, so the last error is below one short document.
    """
    extra, owed = np.zeros(len(sizes), dtype=np.int64), 0.0
    for k in np.argsort(-sizes, kind="stable"):
        owed += sizes[k] * counts[k] * (rates[k] - np.floor(rates[k]))
        if sizes[k] > 0 and rates[k] > np.floor(rates[k]):
            extra[k] = min(counts[k], max(0, round(owed / sizes[k])))
            owed -= extra[k] * sizes[k]
    return extra


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, cap: float = 2,
) -> DataFrame:
    """`(doc_id, size, source_size, target, taken, copies)` for every row of `docs` (doc_id, source).

    `size` gives a document's number of words; null counts as 0. copies says how often the mix
    takes the document whole, `cap` times at most, and taken is copies times size. Which documents of a
    size are taken more often follows from a hash of doc_id, so reruns agree. Documents without words are taken
    as their rate says, which costs nothing. Needs a checkpoint directory.
    """
    slim = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    ).withColumn("_hash", F.xxhash64("doc_id")).checkpoint()
    numbered = global_row_numbers(slim, "source", "size", "_hash", "doc_id", name="_at")
    by_size = numbered.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first"))
    targets = source_targets(
        by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, total_share, cap)

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = group["size"].to_numpy(), group["n"].to_numpy()
        rates = balanced_rates(sizes.astype(float), counts.astype(float), group["target"].iloc[0], cap)
        return group.assign(whole=np.floor(rates).astype(np.int64), extra=whole_copies(sizes, counts, rates))

    same_source = by_size["source"].eqNullSafe(targets["source"])
    plan = by_size.join(targets, same_source).select(by_size["source"], "size", "n", "first", "source_size", "target")
    plan = plan.groupBy("source").applyInPandas(
        settle, "source string, size long, n long, first long, source_size long, target double, whole long, extra long")
    match = numbered["source"].eqNullSafe(plan["source"]) & (numbered["size"] == plan["size"])
    copies = F.col("whole") + (F.col("_at") - F.col("first") < F.col("extra")).cast("long")
    return numbered.join(plan, match).select(
        "doc_id", numbered["size"], "source_size", "target", (copies * numbered["size"]).alias("taken"), copies.alias("copies"))
