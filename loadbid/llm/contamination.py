"""Benchmark decontamination: finds passages of test items in training documents.

Texts are normalised to plain words (a to z, digits, characters beyond ASCII). Every run
of `width` words of an item is a window; a shorter item is one window as a whole. The
windows travel to all tasks as a hash set. Tasks scan the word windows of whole documents:
a rolling hash picks candidates, and the set's own words confirm them. The words inside
confirmed windows can then be cut out, or their documents dropped.

A benchmark too large for one set is scanned in several passes, each with a set of bounded size.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from loadbid.llm.words import BLOCK_BYTES, PLAIN, hash_spans, mix, powers, slices_of, text_buffer, word_bounds

SPAN = StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])
FILTER_MASK = np.uint64((1 << 22) - 1)


@dataclasses.dataclass
class WindowSet:
    """Windows of test items: their words, the items that hold them, and their hashes in order."""

    items: dict[bytes, list[str]]
    lengths: list[int]
    hashes: np.ndarray

    @functools.cached_property
    def seen(self) -> np.ndarray:
        """Whether some window's hash ends in these bits."""
        seen = np.zeros(int(FILTER_MASK) + 1, dtype=bool)
        seen[self.hashes & FILTER_MASK] = True
        return seen

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Places whose hash is in the set."""
        places = np.flatnonzero(self.seen[hashes & FILTER_MASK])
        at = np.searchsorted(self.hashes, hashes[places])
        return places[self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[places]]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, also of those that reach into the next text."""
    power, inverse = powers(max(BLOCK_BYTES, 1 << int(len(words)).bit_length()))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * power[: len(words)])))
    runs = max(len(words) - length + 1, 0)
    return mix((sums[length: length + runs] - sums[:runs]) * inverse[:runs] + np.uint64(length))


def window_set(items: Iterable[tuple[str, str | None]], width: int) -> WindowSet:
    """The windows of `items` (id, text)."""
    found: dict[bytes, set[str]] = {}
    for item, text in items:
        words = (text or "").encode().translate(PLAIN.tobytes()).split()
        for k in range(max(len(words) - width + 1, min(len(words), 1))):
            found.setdefault(b" ".join(words[k: k + width]), set()).add(item)
    by_length: dict[int, list[bytes]] = {}
    for window in found:
        by_length.setdefault(window.count(b" ") + 1, []).append(window)
    hashes = [np.zeros(0, dtype=np.uint64)]
    for length, windows in by_length.items():
        data, offsets = text_buffer(pa.array(windows, pa.binary()))
        starts, ends, firsts = word_bounds(data, offsets)
        hashes.append(run_hashes(hash_spans(data, starts, ends), length)[firsts[:-1]])
    return WindowSet({w: sorted(ids) for w, ids in found.items()}, sorted(by_length), np.unique(np.concatenate(hashes)))


def _scan(batch: pa.RecordBatch, windows: WindowSet) -> list[pa.Array]:
    """n_words, leaked_spans and leaked_items of each document, joined with those of earlier passes."""
    data, offsets = text_buffer(batch.column("text"))
    data = PLAIN[data]
    starts, ends, firsts = word_bounds(data, offsets)
    words = hash_spans(data, starts, ends)
    steps = np.zeros(len(words) + 1, dtype=np.int64)  # +1 where a hit begins, -1 behind its end
    items = [set(known or ()) for known in batch.column("leaked_items").to_pylist()]
    for text, spans in enumerate(batch.column("leaked_spans").to_pylist()):
        for span in spans or ():
            steps[firsts[text] + span["first"]] += 1
            steps[firsts[text] + span["last"] + 1] -= 1
    for length in windows.lengths:
        places = windows.candidates(run_hashes(words, length))
        texts = np.searchsorted(firsts, places, side="right") - 1
        for place, text in zip(places.tolist(), texts.tolist(), strict=True):
            if place + length > firsts[text + 1]:
                continue
            found = windows.items.get(b" ".join(data[starts[place]: ends[place + length - 1]].tobytes().split()))
            if found:
                steps[place] += 1
                steps[place + length] -= 1
                items[text].update(found)
    hit = np.cumsum(steps)[:-1] > 0
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[firsts] = True
    begin = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate(([False], hit[:-1]))))
    end = np.flatnonzero(hit & (edge[1:] | ~np.concatenate((hit[1:], [False]))))
    owner = np.searchsorted(firsts, begin, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((k - firsts[owner]).astype(np.int32)) for k in (begin, end)], names=["first", "last"])
    return [
        pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, firsts).astype(np.int32)), spans),
        pa.array([sorted(ids) for ids in items], pa.list_(pa.string())),
    ]


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 10, max_chars: int = 4_000_000) -> DataFrame:
    """`docs` (text, other columns) with n_words, leaked_spans and leaked_items.

    A span gives the numbers, from 0, of the first and last word of a passage that occurs in
    `items` (item_id, text). leaked_items are the ids of all items with a window in the
    document, in order as strings. Null and empty texts have no words, on either side. An
    item without an id counts under the empty string. Columns of `docs` with the new names are replaced.

    A hash set holds the windows of items with about `max_chars` characters in all. Larger
    benchmarks take several passes, with documents checkpointed in between.
    """
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    passes = max(1, math.ceil((named.agg(F.sum(F.length("text"))).first()[0] or 0) / max_chars))
    new = [StructField("n_words", LongType()), StructField("leaked_spans", ArrayType(SPAN)),
           StructField("leaked_items", ArrayType(StringType()))]
    found = docs.withColumns({field.name: F.lit(None).cast(field.dataType) for field in new})
    for turn in range(passes):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        shared = docs.sparkSession.sparkContext.broadcast(window_set(part, width))
        found = _with_scan(found, shared)
        if turn + 1 < passes:
            found = found.checkpoint()
    return found


def _with_scan(docs: DataFrame, shared) -> DataFrame:
    kept = [c for c in docs.columns if c not in ("n_words", "leaked_spans", "leaked_items")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), *_scan(batch, shared.value)],
                    names=[*kept, "n_words", "leaked_spans", "leaked_items"])

    ordered = docs.select(*kept, "n_words", "leaked_spans", "leaked_items")
    return ordered.mapInArrow(run, ordered.schema)


def hit_words(spans: str = "leaked_spans"):
    """Number of words in the spans of `find_leaks`."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)


def without_passages(found: DataFrame) -> DataFrame:
    """Documents of `find_leaks` with the leaked passages cut out of text; the marks go as well.

    A passage goes from the first letter of its first word to the last of its last word. What
    stands around it stays as it is.
    """
    schema = found.drop("n_words", "leaked_spans", "leaked_items").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                data, offsets = text_buffer(batch.column("text"))
                starts, ends, firsts = word_bounds(PLAIN[data], offsets)
                texts = batch.column("text").to_pylist()
                for k, spans in enumerate(batch.column("leaked_spans").to_pylist()):
                    if spans:
                        cuts = [offsets[k]]
                        for span in spans:
                            cuts += [starts[firsts[k] + span["first"]], ends[firsts[k] + span["last"]]]
                        cuts.append(offsets[k + 1])
                        kept = zip(cuts[::2], cuts[1::2], strict=True)
                        texts[k] = b"".join(data[a:b].tobytes() for a, b in kept).decode()
                columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema)


def without_documents(found: DataFrame) -> DataFrame:
    """Documents of `find_leaks` without any leaked passage; the marks go as well."""
    return found.where(F.size("leaked_spans") == 0).drop("n_words", "leaked_spans", "leaked_items")
