"""Quality rules for documents: text counts, repetition, and likeness to trusted text.

Everything is built from SQL expressions on one row at a time, so the rules run
inside the scan of the documents and need no shuffle of texts.

The likeness is a log-likelihood ratio of hashed n-grams (single tokens and pairs
of neighbours) between two multinomials: one counted over trusted documents, one
over the whole corpus. A document's score is the mean ratio of its n-grams, so
long and short documents are judged alike, and one fixed threshold decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
TOKEN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\x20\x09-\x0D]+"
WINDOW = 8


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII blanks; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def window_hashes(words: Column) -> Column:
    """Hash of each run of WINDOW (8) words, built from hashes of runs half as long."""

    def doubled(runs: Column, width: int) -> Column:
        return _with(runs, lambda r: F.transform(r, lambda x, i: F.xxhash64(x, F.get(r, i + width))))

    runs = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        runs = doubled(runs, width)
    return F.slice(runs, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def covered_words(windows: Column) -> Column:
    """How many words lie in a window that occurs at least twice.

    The windows are sorted with their places, so that equal ones are neighbours;
    the places of the repeated ones then give the length of their union.
    """
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    return _with(ranked, lambda ordered: _with(places(ordered), lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )))


def _with(value: Column, body) -> Column:
    """`body(value)` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """`docs` with the counts and base_failed; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.withColumn("_words", words_of(F.col("text")))
        .withColumn("_windows", window_hashes(F.col("_words")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": repeated_lines(F.col("text")).cast("long"),
            "n_repeat_words": F.when(
                F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0),
            ).otherwise(covered_words(F.col("_windows"))).cast("long"),
        })
        .drop("_words", "_windows")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent))
    )


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Bucket of every token and of every pair of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return _with(tokens, lambda t: F.concat(
        F.transform(t, lambda x: bucket(x)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda x, i: bucket(F.get(t, i), x)),
    ))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, smoothing: float) -> list[float]:
    """Log ratio of each bucket's frequency in trusted documents and in all documents.

    `smoothing` is added to the observed and to the expected count, so buckets
    with little evidence say nothing. The list has `buckets` entries.
    """
    counts = lambda d: d.select(F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket")).groupBy("bucket")
    raw = counts(docs).agg(F.count(F.lit(1)).alias("raw"))
    target = counts(trusted).agg(F.count(F.lit(1)).alias("target"))
    both = raw.join(target, "bucket", "left").fillna(0).toPandas()
    if not both["target"].sum():
        return [0.0] * buckets
    share = both["target"].sum() / both["raw"].sum()
    ratio = (both["target"] + smoothing) / (both["raw"] * share + smoothing)
    out = [0.0] * buckets
    for bucket, value in zip(both["bucket"], ratio, strict=True):
        out[bucket] = math.log(value)
    return out


def mean_ratio(text: Column, ratios: list[float]) -> Column:
    """Mean log ratio over the n-grams of a text; null for a text without any."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    return _with(ngram_buckets(text, len(ratios)), lambda found: F.when(F.size(found) > 0, F.aggregate(
        found, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) / F.size(found)))


def judge_documents(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 16, smoothing: float = 10.0,
    threshold: float = -0.1, max_trusted: int = 20_000,
) -> DataFrame:
    """`docs` with the counts of `text_rules`, likeness, and kept: the verdict on each document.

    `trusted_ids` (doc_id) names documents of known good quality. At most
    `max_trusted` of them, chosen by hash, stand for trusted text; the raw corpus
    is counted whole. A document is kept unless the counts fail it or its
    likeness is below `threshold`. Null and empty texts fail. Without trusted
    documents every likeness is 0.
    """
    chosen = (
        trusted_ids.where("doc_id is not null").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    )
    trusted = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
    ratios = likelihood_ratios(docs, trusted, buckets, smoothing)
    return text_rules(docs.withColumn("likeness", mean_ratio(F.col("text"), ratios))).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce(F.col("likeness"), F.lit(threshold)) >= threshold))
