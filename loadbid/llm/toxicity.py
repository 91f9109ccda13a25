"""Toxicity of documents: a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples they share, also with other letters in
between; every skipped letter weakens a match. Insults therefore stay alike when letters
are inserted or spaced out. The machine is trained on words: in a toxic document the
words that speak most against it, in a clean one words at random and those most
easily mistaken. Landmark words span the kernel's space (Nystrom approximation), so
the trained machine folds into one table of weights for letter triples, and scoring
a word is a short sum whatever the number of landmarks.

A document's score is a logistic function of its worst words.
"""

from __future__ import annotations

import dataclasses
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loadbid.llm.words import hash_spans, mix, slices_of, text_buffer

LETTERS = 64
HEAD = 63  # stands before the first letter of a word, so that beginnings count
SPAN = 5  # the farthest that the third letter of a triple may be from the first
DECAY = 0.6
WORST = 3

# Codes of bytes: letters 1 to 26 whatever their case, digits as the letters they imitate, 0 for blanks,
# and 27 to 62 for the bytes of other scripts. Punctuation has no code: it is skipped.
_SKIPPED = 255
_CODES = np.full(256, _SKIPPED, dtype=np.uint8)
_CODES[[9, 10, 11, 12, 13, 32]] = 0
for _k in range(26):
    _CODES[[65 + _k, 97 + _k]] = _k + 1
for _digit, _letter in zip(b"0123456789", b"oizeasgtbg", strict=True):
    _CODES[_digit] = _letter - 96
_CODES[128:] = 27 + np.arange(128) % 36

_GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]


@dataclasses.dataclass
class Units:
    """Words of many texts: letter codes in a row, where each word begins, and its text."""

    codes: np.ndarray
    begins: np.ndarray
    owner: np.ndarray

    def __len__(self) -> int:
        return len(self.begins)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.begins, len(self.codes)))

    def take(self, chosen: np.ndarray) -> Units:
        sizes = self.lengths[chosen]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(begins, sizes) + np.repeat(self.begins[chosen], sizes)
        return Units(self.codes[at], begins, self.owner[chosen])


def units_of(texts: pa.Array) -> Units:
    """The words of each text; a row of single letters counts as one word."""
    data, offsets = text_buffer(texts)
    codes = _CODES[data]
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    seen = codes != _SKIPPED
    codes, text_of = codes[seen], text_of[seen]
    inside = codes > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (text_of[1:] != text_of[:-1])
    codes, text_of, first = codes[inside], text_of[inside], first[inside]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Units(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    single = np.diff(np.append(starts, len(codes))) == 1
    joined = single[1:] & single[:-1] & (text_of[starts[1:]] == text_of[starts[:-1]])
    starts = starts[np.append(True, ~joined)]
    sizes = np.diff(np.append(starts, len(codes))) + 1
    return Units(np.insert(codes, starts, HEAD), np.cumsum(sizes) - sizes, text_of[starts])


def distinct(units: Units) -> tuple[np.ndarray, np.ndarray]:
    """Number of one unit of each spelling, and for every unit the place of its spelling in that list."""
    ends = units.begins + units.lengths
    hashes = hash_spans(units.codes, units.begins, ends) if len(units) else np.zeros(0, np.uint64)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return first, which


def triples(units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit, number and weight of every letter triple; a unit's squared weights sum to about one."""
    codes = units.codes.astype(np.int32)
    of = np.repeat(np.arange(len(units)), units.lengths)
    found = []
    for a, b in _GAPS:
        n = len(codes) - a - b
        if n <= 0:
            continue
        same = np.flatnonzero(of[:n] == of[a + b:])
        key = (codes[same] * LETTERS + codes[same + a]) * LETTERS + codes[same + a + b]
        found.append((of[same], key, np.full(len(same), DECAY ** (a + b), dtype=np.float32)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    unit, key, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(unit, weight.astype(np.float64) ** 2, minlength=len(units)))
    return unit, key, (weight / norm[unit]).astype(np.float32)


def word_scores(units: Units, table: np.ndarray, step: int = 20_000) -> np.ndarray:
    """Margin of each word under the folded machine; the table's last entry is the offset."""
    out = np.empty(len(units))
    for low in range(0, len(units), step):
        part = units.take(np.arange(low, min(low + step, len(units))))
        unit, key, weight = triples(part)
        out[low: low + step] = np.bincount(unit, weight * table[key], minlength=len(part)) + table[-1]
    return out


def distinct_units(texts: pa.Array, step: int = 100) -> Units:
    """The words of each text, each spelling once a text; texts are read a few at a time."""
    parts, begins = [], 0
    for low in range(0, len(texts), step):
        units = units_of(texts.slice(low, step))
        if len(units):
            first, which = distinct(units)
            once = np.unique(units.owner * len(first) + which, return_index=True)[1]
            part = units.take(once)
            parts.append(Units(part.codes, part.begins + begins, part.owner + low))
            begins += len(part.codes)
    if not parts:
        return units_of(texts.slice(0, 0))
    return Units(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("codes", "begins", "owner")))


def worst_scores(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The WORST highest margins of distinct words in each text, the highest first; -3 where there are fewer."""
    units = units_of(texts)
    out = np.full((len(texts), WORST), -3.0)
    if not len(units):
        return out
    first, which = distinct(units)
    scores = np.clip(word_scores(units.take(first), table), -3.0, 3.0)
    # Only a text's distinct words count, so a repeated word is taken once.
    pairs = np.unique(units.owner * len(first) + which)
    owner, margin = pairs // len(first), scores[pairs % len(first)]
    order = np.lexsort((-margin, owner))
    owner, margin = owner[order], margin[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    top = rank < WORST
    out[owner[top], rank[top]] = margin[top]
    return out


def _machine(units: Units, labels: np.ndarray, landmarks: Units, penalty: float = 1e-3) -> np.ndarray:
    """Train on words labelled 1 and -1 and fold the result into a table over triples."""
    unit, key, weight = triples(landmarks)
    used, column = np.unique(key, return_inverse=True)
    explicit = np.zeros((len(landmarks), len(used)), dtype=np.float32)
    np.add.at(explicit, (unit, column), weight)
    values, vectors = np.linalg.eigh((explicit @ explicit.T).astype(np.float64))
    strong = values > 1e-4 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    unit, key, weight = triples(units)
    place = np.minimum(np.searchsorted(used, key), len(used) - 1)
    known = used[place] == key
    unit, place, weight = unit[known], place[known], weight[known]
    features = np.ones((len(units), int(strong.sum()) + 1))
    projection = (explicit.T @ root).astype(np.float32)
    for low in range(0, len(units), 500):
        part = (unit >= low) & (unit < low + 500)
        block = np.zeros((min(500, len(units) - low), len(used)), dtype=np.float32)
        np.add.at(block, (unit[part] - low, place[part]), weight[part])
        features[low: low + 500, :-1] = block @ projection
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum()))
    solution = np.zeros(features.shape[1])
    ridge = np.full(len(solution), penalty)
    ridge[-1] = 1e-8
    for _ in range(30):  # Newton steps on the squared hinge loss; each solves for the current support vectors
        support = labels * (features @ solution) < 1
        x, s = features[support], share[support]
        after = np.linalg.solve((x.T * s) @ x + np.diag(ridge), (x.T * s) @ labels[support])
        if np.allclose(after, solution, atol=1e-6):
            break
        solution = after
    table = np.zeros(LETTERS ** 3 + 1, dtype=np.float32)
    table[used] = projection @ solution[:-1]
    table[-1] = solution[-1]
    return table


def _first_suspects(units: Units, which: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each spelling, how much more often toxic documents have a word with the same beginning."""
    spelled = units.take(first)
    best = np.full(len(first), -np.inf)
    for head in (5, 6, 7, 1 << 20):  # letters, with the mark before the first
        sizes = np.minimum(spelled.lengths, head)
        keys = np.unique(hash_spans(spelled.codes, spelled.begins, spelled.begins + sizes), return_inverse=True)[1]
        pairs = np.unique(keys[which].astype(np.int64) * len(toxic) + units.owner)
        bad = toxic[pairs % len(toxic)]
        hits = np.bincount(pairs // len(toxic), bad, minlength=keys.max() + 1)
        misses = np.bincount(pairs // len(toxic), ~bad, minlength=keys.max() + 1)
        ratio = np.log((hits + 0.5) / (misses + 0.5) * (~toxic).sum() / max(1, toxic.sum()))
        best = np.maximum(best, np.where(hits >= 2, ratio * np.sqrt(hits), 0.0)[keys])
    return best


def train(texts: pa.Array, toxic: np.ndarray, turns: int = 3, landmarks: int = 320) -> tuple[np.ndarray, np.ndarray]:
    """The folded machine, and the weights of a document's worst words with an offset at the end."""
    units = distinct_units(texts)
    if not toxic.any() or toxic.all() or not len(units):
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
        return np.zeros(LETTERS ** 3 + 1, np.float32), np.append(np.zeros(WORST), np.log(share / (1 - share)))
    first, which = distinct(units)
    pairs = np.unique(units.owner * len(first) + which)
    owner, spelling = pairs // len(first), pairs % len(first)
    margin, spelled = _first_suspects(units, which, first, toxic), units.take(first)
    in_clean = np.bincount(spelling, ~toxic[owner], minlength=len(first)) > 0
    draw = mix(np.arange(len(first), dtype=np.uint64) + np.uint64(11)).argsort()
    for _ in range(turns):
        order = np.lexsort((-margin[spelling], owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        witness = spelling[order[(rank < 2) & toxic[owner[order]]]]
        votes = np.bincount(witness, minlength=len(first)) * (~in_clean)
        positive = np.flatnonzero(votes)
        positive = positive[np.argsort(-votes[positive], kind="stable")][:3000]
        clean = np.flatnonzero(in_clean)
        hard = clean[np.argsort(-margin[clean], kind="stable")][:3000]
        negative = np.unique(np.concatenate((hard, draw[in_clean[draw]][:9000])))
        chosen = np.concatenate((positive, negative))
        if not len(positive):
            break
        marks = np.concatenate((positive[: landmarks // 2], hard[: landmarks // 4], negative[:: max(1, len(negative) * 4 // landmarks)]))
        labels = np.concatenate((np.ones(len(positive)), -np.ones(len(negative))))
        table = _machine(spelled.take(chosen), labels, spelled.take(np.unique(marks)))
        margin = word_scores(spelled, table)
    else:
        worst = [worst_scores(texts.slice(low, 100), table) for low in range(0, len(texts), 100)]
        return table, _logistic(np.concatenate(worst), toxic)
    return np.zeros(LETTERS ** 3 + 1, np.float32), np.append(np.zeros(WORST), np.log(toxic.mean() / (1 - toxic.mean())))


def _logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    x = np.column_stack((features, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.array([1e-1] * WORST + [1e-3])
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (toxic - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 6000) -> bytes:
    """Train on `docs` (doc_id, text) by `labels` (doc_id, toxic) and return the model.

    At most `max_documents` labelled documents of `docs`, chosen by hash, are used; one task trains on them.
    """
    present = labels.where("toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy() > 0)
        packed = io.BytesIO()
        np.savez_compressed(packed, table=model[0], weights=model[1])
        return pa.table({"model": pa.array([packed.getvalue()], pa.binary())})

    rows = sample.groupBy().applyInArrow(run, "model binary").collect()
    if rows:
        return bytes(rows[0]["model"])
    empty = io.BytesIO()
    np.savez_compressed(empty, table=np.zeros(LETTERS ** 3 + 1, np.float32), weights=np.append(np.zeros(WORST), -3.0))
    return empty.getvalue()


def score_documents(
    docs: DataFrame, model: bytes, threshold: float = 0.3, score: str = "score", predicted: str = "predicted",
) -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 from `threshold` on) for each whole text.

    Null and empty texts score as texts without suspicious words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c not in (score, predicted)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = np.load(io.BytesIO(shared.value))
        table, weights = loaded["table"], loaded["weights"]
        for whole in batches:
            for batch in slices_of(whole, "text", 1 << 20):
                value = worst_scores(batch.column("text"), table) @ weights[:-1] + weights[-1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))], names=[*columns, score])

    kept = docs.select(*columns)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(score, DoubleType())])).withColumn(
        predicted, (F.col(score) >= threshold).cast("int"))
