"""Scores of texts under a hashed maximum-entropy language model.

The chance of a word is the chance of its class, given the words before it, times
the chance of the word within its class. The first factor is a softmax over a few dozen
classes with hashed features: the last word, the one before, both together, and a
skip over each of them. The second comes from counts over all training text.
A word's class follows from its last bytes. Endings that keep the same company share
a class, so classes tell languages and kinds of words apart, for unseen words too.

Training is distributed. In each turn every task starts from the shared
weights, takes gradient steps over mini-batches of its own texts, and the tasks' weights are
averaged row by row. Each training text is used in one turn.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbid.llm.words import hash_spans, mix, slices_of, text_buffer, word_bounds

END = np.uint64(0x9E6C63D0676A9A99)  # hash of the token that ends every text
ENDINGS = 1024
COMPANY = 256
CLASSES = 32
ROWS = 1 << 14
FEATURES = 5
BATCH = 4096
SMOOTHING = 0.1
FREQUENT = 1 << 17


@dataclasses.dataclass
class Tokens:
    """Tokens of many texts in a row: hashes, endings, and where each text begins (one more at the end)."""

    hashes: np.ndarray
    endings: np.ndarray
    begins: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    data, offsets = text_buffer(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    counts = np.diff(firsts)
    begins = np.concatenate(([0], np.cumsum(counts + 1)))
    tail = np.maximum(ends - 3, starts)
    closing = hash_spans(data, tail, ends) if len(starts) else np.zeros(0, np.uint64)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)
    hashes = np.full(begins[-1], END, dtype=np.uint64)
    hashes[at] = hash_spans(data, starts, ends)
    endings = np.zeros(begins[-1], dtype=np.int64)  # ending 0 is the end of a text
    endings[at] = 1 + (closing % np.uint64(ENDINGS - 1)).astype(np.int64)
    return Tokens(hashes, endings, begins)


def count_tokens(docs: DataFrame) -> DataFrame:
    """`(kind, key, ending, n)`: how often each token occurs (kind 0), and each ending beside each group of words (kind 1)."""

    def rows(kind: int, keys: np.ndarray, endings: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(endings.astype(np.int32)),
            pa.array(n.astype(np.int64))], names=["kind", "key", "ending", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside = np.zeros(ENDINGS * COMPANY, dtype=np.int64)
        for whole in batches:
            for batch in slices_of(whole, "text", 8 << 20):
                tokens = tokens_of(batch.column("text"))
                company = (mix(tokens.hashes) % np.uint64(COMPANY)).astype(np.int64)
                beside += np.bincount(tokens.endings[1:] * COMPANY + company[:-1], minlength=len(beside))
                beside += np.bincount(tokens.endings[:-1] * COMPANY + company[1:], minlength=len(beside))
                found, first, n = np.unique(tokens.hashes.view(np.int64), return_index=True, return_counts=True)
                yield rows(0, found, tokens.endings[first], n)
        keys = np.flatnonzero(beside)
        yield rows(1, keys, np.zeros(len(keys)), beside[keys])

    return docs.select("text").mapInArrow(run, "kind int, key long, ending int, n long").groupBy(
        "kind", "key", "ending").agg(F.sum("n").alias("n"))


def classes_of_endings(company: np.ndarray) -> np.ndarray:
    """Class of each ending, from how often it stands beside each group of words; class 0 is the end of a text."""
    total = company.sum(axis=1)
    shares = np.sqrt((company + company.sum(axis=0) / max(company.sum(), 1) * 20) / (total + 20)[:, None])
    centres = shares[np.argsort(-total, kind="stable")[: CLASSES - 1]].copy()
    for _ in range(25):
        nearest = (shares @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        for k in range(len(centres)):
            own = nearest == k
            if total[own].sum():
                centres[k] = np.average(shares[own], axis=0, weights=total[own] + 1e-9)
    out = nearest + 1
    out[0] = 0
    return out


def features_of(tokens: Tokens) -> np.ndarray:
    """Rows of the weight table for each token: its features, hashed; a text starts after END."""
    n = len(tokens.hashes)
    place = np.arange(n) - np.repeat(tokens.begins[:-1], np.diff(tokens.begins))
    back = []
    for k in (1, 2, 3):
        before = np.full(n, END, dtype=np.uint64)
        before[k:] = tokens.hashes[: n - k] if k < n else before[k:]
        back.append(np.where(place >= k, before, END))
    keys = (back[0], back[1] + np.uint64(1), mix(back[0]) + back[1], back[2] + np.uint64(2), mix(back[0]) ^ back[2])
    return np.stack([(mix(key + np.uint64(k * 7919)) % np.uint64(ROWS)).astype(np.int32) for k, key in enumerate(keys)])


def exponentials(rows: np.ndarray, weights: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logits of each token's classes, shifted so that the largest is 0, and their exponentials."""
    logits = weights.take(rows[0], axis=0)
    logits += offset
    for row in rows[1:]:
        logits += weights.take(row, axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    return logits, np.exp(logits)


def log_chances(rows: np.ndarray, target: np.ndarray, weights: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Natural log of the softmax chance of each token's own class."""
    logits, powers = exponentials(rows, weights, offset)
    return logits[np.arange(len(target)), target] - np.log(powers.sum(axis=1))


def sum_runs(values: np.ndarray, at: np.ndarray, first: np.ndarray, short: int = 10) -> np.ndarray:
    """Sums of `values[at]` over the runs of `at` that begin at `first`.

    Most runs are short: their members are added one place at a time, for all runs at once.
    """
    lengths = np.diff(np.append(first, len(at)))
    out = values.take(at[first], axis=0)
    for k in range(1, short):
        more = np.flatnonzero((lengths > k) & (lengths <= short))
        out[more] += values.take(at[first[more] + k], axis=0)
    for run in np.flatnonzero(lengths > short):
        out[run] = values.take(at[first[run]: first[run] + lengths[run]], axis=0).sum(axis=0)
    return out


def descend(tokens: Tokens, classes: np.ndarray, weights: np.ndarray, squares: np.ndarray, offset: np.ndarray) -> None:
    """Gradient steps (Adagrad) over the tokens in mini-batches; changes `weights` and `squares`."""
    target, rows = classes[tokens.endings], features_of(tokens)
    for low in range(0, len(target), BATCH):
        part, y = rows[:, low: low + BATCH], target[low: low + BATCH]
        _, error = exponentials(part, weights, offset)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y] -= 1
        flat = part.reshape(-1).astype(np.uint16)  # ROWS fits; short integers sort fastest
        order = np.argsort(flat, kind="stable")
        ordered = flat[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        used = ordered[first].astype(np.int64)
        gradient = sum_runs(error, order % len(y), first)
        seen = squares.take(used, axis=0)
        seen += gradient ** 2
        squares[used] = seen
        gradient *= 0.15
        gradient /= np.sqrt(seen, out=seen)
        weights[used] -= gradient


def train(docs: DataFrame, classes: np.ndarray, offset: np.ndarray, turns: int = 2) -> np.ndarray:
    """Weights of the class softmax, learnt from the texts of `docs`."""
    weights = np.zeros((ROWS, CLASSES), dtype=np.float32)
    columns = [f"w{k}" for k in range(CLASSES)]
    for turn in range(turns):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, squares = shared.value.copy(), np.full((ROWS, CLASSES), 1.0, dtype=np.float32)
            for whole in batches:
                for batch in slices_of(whole, "text", 2 << 20):
                    descend(tokens_of(batch.column("text")), classes, own, squares, offset)
            seen = np.flatnonzero((squares > 1.0).any(axis=1))
            if len(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen.astype(np.int32)), *(pa.array(own[seen, k]) for k in range(CLASSES))], names=["row", *columns])

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).select("text")
        learnt = part.mapInArrow(run, "row int, " + ", ".join(f"{c} float" for c in columns)).groupBy("row").agg(
            *[F.avg(c).cast("float").alias(c) for c in columns]).toPandas()  # ROWS rows at most
        weights[learnt["row"].to_numpy()] = learnt[columns].to_numpy(dtype=np.float32)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text, learning from the documents where `held_out` is false.

    `docs` has doc_id and text; null texts count as empty. Returns doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score (smoothed single-token counts) and score (the model).
    A null `held_out` counts as true. Without training text every token is equally unknown. Needs a checkpoint directory.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = rows.where("not held_out")
    counted = count_tokens(training).checkpoint()
    counts = counted.where("kind = 0").select(F.col("key").alias("token"), "ending", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    beside = counted.where("kind = 1").select("key", "n").toPandas()  # ENDINGS x COMPANY rows at most
    company = np.zeros(ENDINGS * COMPANY)
    company[beside["key"]] = beside["n"]
    classes = classes_of_endings(company.reshape(ENDINGS, COMPANY))

    # At most FREQUENT tokens can have that share of all tokens; their counts go to every task.
    frequent = counts.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("token")
    tables = spark.sparkContext.broadcast((frequent["token"].to_numpy(), np.log10(frequent["n"].to_numpy() + SMOOTHING)))
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    members = np.zeros((CLASSES, 2))
    np.add.at(members, classes[by_ending["ending"]], by_ending[["n", "words"]].to_numpy(dtype=float))
    offset = np.log((members[:, 0] + 1.0) / (members[:, 0] + 1.0).sum()).astype(np.float32)
    weights = spark.sparkContext.broadcast(train(training, classes, offset))
    within = np.log10(members[:, 0] + SMOOTHING * (members[:, 1] + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = tables.value
        for whole in batches:
            for batch in slices_of(whole, "text", 2 << 20):
                tokens = tokens_of(batch.column("text"))
                keys, target, features = tokens.hashes.view(np.int64), classes[tokens.endings], features_of(tokens)
                chance = np.empty(len(keys))
                for low in range(0, len(keys), BATCH):
                    y = target[low: low + BATCH]
                    chance[low: low + BATCH] = log_chances(features[:, low: low + BATCH], y, weights.value, offset)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                count_part = np.where(found, logs[at], 0.0) if len(known) else np.zeros(len(keys))
                begins = tokens.begins[:-1]
                rare = np.concatenate(([0], np.cumsum(~found)))[tokens.begins]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(tokens.begins)),
                    pa.array(np.add.reduceat(found.astype(np.int64), begins)), pa.array(np.add.reduceat(count_part, begins)),
                    pa.array(np.add.reduceat(chance / np.log(10) - within[target], begins)),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(keys[~found])),
                ], names=["doc_id", "held_out", "n_tokens", "n_frequent", "log_counts", "log_classes", "rare"])

    scored = rows.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double, log_classes double, rare array<long>",
    ).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    others = (
        scored.select("_row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left").groupBy("_row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rare"))
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    unit = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(others, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (log_counts - F.col("n_tokens") * unit).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))
