"""Byte-level BPE encoding and decoding of whole texts.

Text is split into words (the tokenizer's own pieces before merging). Spark counts the
distinct words of the corpus, and each frequent one is encoded once. Tasks get these as a compact
table of hashes and ids, in which every occurrence of a word finds its ids by position; rare words
are encoded on the spot. Decoding joins ids with the table of pieces. Each text is decoded
again in the same step and compared, so a wrong entry could not go unnoticed: such a text is encoded
as a whole instead.
"""

from __future__ import annotations

import dataclasses
import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from loadbid.llm.words import CASED_CODES, hash_spans, slices_of, text_buffer

BATCH = 10_000  # words that the tokenizer gets at once
BLANK, LETTER, NUMBER, OTHER = range(4)
# Endings that stand apart from the word before them, after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_kinds() -> np.ndarray:
    """Kind of every code point: blank, letter, number or other."""
    everything = "".join(map(chr, [*range(0xD800), *([0xFFFF] * 0x800), *range(0xE000, 0x110000)]))
    kinds = np.full(len(everything), OTHER, dtype=np.uint8)
    for kind, pattern in ((BLANK, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            kinds[run.start(): run.end()] = kind
    return kinds


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins in `data`, and for each text the number of its first word.

    Words follow each other without gaps. A word is a run of letters, of numbers or of other characters, with a single
    space before it, or a run of blanks. The last blank before a word stands apart from other blanks.
    """
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)  # byte at which each character begins
    kind = np.append(character_kinds()[chars], BLANK)
    edge = np.zeros(len(chars) + 1, dtype=bool)
    edge[np.searchsorted(places, offsets)] = True
    begins = edge.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    last_blank = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~edge[1:])
    begins[last_blank] = True
    begins[last_blank[chars[last_blank] == 32] + 1] = False

    padded = np.append(chars, np.zeros(2, dtype=np.uint32))
    marks = np.flatnonzero((chars == ord("'")) & begins[:-1] & ~edge[1:])
    for ending in ENDINGS:
        there = marks[padded[marks + 1] == ord(ending[0])]
        if len(ending) == 2:
            there = there[(padded[there + 2] == ord(ending[1])) & ~edge[np.minimum(there + 2, len(chars))]]
        begins[there + 1] = False
        begins[there + 1 + len(ending)] = True
    starts = places[np.flatnonzero(begins[:-1])]
    return starts, np.searchsorted(starts, offsets)


@dataclasses.dataclass
class WordTable:
    """Ids of words: those of the word with hash `hashes[k]` are `ids[begins[k]:begins[k + 1]]`."""

    hashes: np.ndarray
    begins: np.ndarray
    ids: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, -1 for those that are not in the table."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def word_table(words: list[bytes], tokenizer: Tokenizer) -> WordTable:
    """The ids of each of the distinct `words`."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths)
    hashes = hash_spans(np.frombuffer(b"".join(words), dtype=np.uint8), ends - lengths, ends, CASED_CODES)
    order = np.argsort(hashes)
    ids, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
    for k in range(0, len(order), BATCH):
        batch = [words[i].decode() for i in order[k: k + BATCH]]
        found = tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(found.ids, dtype=np.int32))
        sizes.append(np.bincount(found.word_ids, minlength=len(batch)))
    return WordTable(hashes[order], np.cumsum(np.concatenate(sizes)), np.concatenate(ids))


def plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes slices of texts with a table of frequent words, and decodes them to check."""

    def __init__(self, definition: str, frequent: WordTable):
        self.tokenizer, self.frequent = plain_tokenizer(definition), frequent
        self.pieces = pa.array(byte_pieces(definition), pa.large_binary())
        marks = [t["content"].encode() for t in json.loads(definition)["added_tokens"]]
        # Marks such as the end of a text are tokens of their own, wherever they stand.
        self.marks = regex.compile(b"|".join(map(regex.escape, marks))) if marks else None

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text's ids begin (one more at the end)."""
        starts, firsts = split_words(data, offsets)
        hashes = hash_spans(data, starts, np.append(starts[1:], len(data))[: len(starts)], CASED_CODES)
        rows = self.frequent.find(hashes)
        missing = np.flatnonzero(rows < 0)
        ids, begins = self.frequent.ids, self.frequent.begins
        if len(missing):
            _, at = np.unique(hashes[missing], return_index=True)
            ends = np.append(starts, len(data))
            rare = word_table([data[starts[k]: ends[k + 1]].tobytes() for k in missing[at]], self.tokenizer)
            rows[missing] = len(begins) + rare.find(hashes[missing])
            begins, ids = np.concatenate((begins, rare.begins + len(ids))), np.concatenate((ids, rare.ids))
        sizes = begins[np.minimum(rows + 1, len(begins) - 1)] - begins[rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return ids[np.repeat(begins[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends[firsts]

    def run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`; texts with marks, and any that would not decode to themselves, go through the tokenizer whole."""
        data, offsets = text_buffer(texts)
        ids, starts = self.encode(data, offsets)
        decoded, cuts = join_pieces(ids, starts, self.pieces)
        whole = set(np.searchsorted(offsets, [m.start() for m in self.marks.finditer(data)], side="right") - 1) if self.marks else set()
        if len(decoded) != len(data) or (cuts != offsets).any() or (decoded != data).any():
            pairs = zip(cuts[:-1], cuts[1:], offsets[:-1], offsets[1:], strict=True)
            whole |= {k for k, (a, b, c, d) in enumerate(pairs) if decoded[a:b].tobytes() != data[c:d].tobytes()}
        if whole:
            parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            for k in whole:
                text = data[offsets[k]: offsets[k + 1]].tobytes().decode()
                parts[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)
            ids, starts = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))
        return ids, starts


def byte_pieces(definition: str) -> list[bytes]:
    """The bytes each id stands for, by id; empty for unused ids."""
    # In the vocabulary's spelling a visible Latin-1 character is its own byte; the other bytes follow from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    model = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in word) for word, i in model["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def read_definition(path: str) -> str:
    """The tokenizer's JSON file, from a path on the driver; tasks get its content."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def join_pieces(ids: np.ndarray, starts: np.ndarray, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that all ids stand for, in a row, and where those of each run of ids begin."""
    joined = pieces.take(pa.array(ids))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(joined) + 1]
    return np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]], offsets[starts]


def decoded_texts(ids: np.ndarray, starts: np.ndarray, pieces: pa.Array) -> pa.Array:
    """The text that each run of ids stands for; bytes that are no UTF-8 become the replacement character."""
    data, cuts = join_pieces(ids, starts, pieces)
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


def count_words(texts: DataFrame) -> DataFrame:
    """`(word, n)`: how often each word occurs in `texts` (text).

    Words that are alone in a few MB of text are left out there, since no frequent word is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                data, offsets = text_buffer(batch.column("text"))
                starts, _ = split_words(data, offsets)
                ends = np.append(starts, len(data))
                hashes = hash_spans(data, starts, ends[1:], CASED_CODES)
                _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
                at, counts = at[counts > 1], counts[counts > 1]
                words = [data[starts[k]: ends[k + 1]].tobytes() for k in at]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts)], names=["word", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(texts: DataFrame, definition: str, max_words: int) -> WordTable:
    """Ids of the words that make up at least one in `max_words` of all: never more than `max_words`."""
    counted = count_words(texts).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = plain_tokenizer(definition)
        for batch in batches:
            table = word_table(batch.column("word").to_pylist(), tokenizer)
            ids = pa.ListArray.from_arrays(pa.array(table.begins.astype(np.int32)), pa.array(table.ids))
            yield pa.RecordBatch.from_arrays([pa.array(table.hashes.view(np.int64)), ids], names=["hash", "ids"])

    # The tokenizer takes memory that tasks have and Spark's driver may not.
    frequent = counted.where(F.col("n") * max_words >= total).select("word").mapInArrow(run, "hash long, ids array<int>").toArrow()
    hashes, ids = frequent["hash"].to_numpy().view(np.uint64), frequent["ids"].combine_chunks()
    order = np.argsort(hashes)
    ids = ids.take(pa.array(order))
    return WordTable(hashes[order], ids.offsets.to_numpy().astype(np.int64), ids.values.to_numpy())


def encode_texts(
    docs: DataFrame, definition: str, decoded: bool = False, round_trip: bool = False, max_words: int = 1 << 21,
) -> DataFrame:
    """`docs` with token_ids, the ids of the whole text.

    On request also with decoded, the text that the ids stand for, and round_trip, whether that is the text itself.
    Null texts count as empty. Columns of `docs` with these names are replaced. Needs a checkpoint directory.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent_words(docs, definition, max_words)))
    new = [StructField("token_ids", ArrayType(IntegerType()))]
    new += [StructField("decoded", StringType())] * decoded + [StructField("round_trip", BooleanType())] * round_trip
    plain = docs.drop(*[field.name for field in new])
    schema = StructType([*plain.schema, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for whole in batches:
            for batch in slices_of(whole, "text", 1 << 20):
                ids, starts = encoder.run(batch.column("text"))
                columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))]
                texts = decoded_texts(ids, starts, encoder.pieces) if decoded or round_trip else None
                columns += [texts] * decoded
                columns += [pc.equal(texts, batch.column("text").fill_null(""))] * round_trip
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return plain.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """`encoded` with its column token_ids replaced by decoded, the text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    kept = encoded.drop("token_ids", "decoded")
    schema = StructType([*kept.schema, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(byte_pieces(shared.value), pa.large_binary())
        for batch in batches:
            lists = batch.column("token_ids")
            ends = lists.offsets.to_numpy()
            texts = decoded_texts(lists.values[ends[0]: ends[-1]].to_numpy(), ends - ends[0], pieces)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), texts], names=schema.names)

    return encoded.drop("decoded").mapInArrow(run, schema)
