"""Filter audit, importance resampling and decontamination against plain statements of what they return."""

import hashlib
import itertools
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from loadbid.llm import contamination, filter_audit, resampling

PLAIN_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, weight string, n_words string, part string"


def plain_words(text):
    return PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(draw, length):
    words = ["River", "stone", "maple", "lantern", "quiet", "ñandú", "seven", "grain", "copper", "it's", "42"]
    return " ".join(draw.choice(words) + str(draw.randrange(60)) for _ in range(length))


def made_up_rows():
    """Invented documents and test items: some documents quote items, and some rows are odd."""
    draw = random.Random(11)
    items = [(k, sentence(draw, 25)) for k in range(8)] + [(8, "Kurz, und GUT!"), (9, None), (10, ""), (11, "...")]
    items.append((12, items[0][1]))
    texts = [sentence(draw, draw.choice([15, 40, 230])) for _ in range(60)]
    for k in range(0, 24, 3):
        quoted = items[k // 3][1].split()[k % 5: k % 5 + 9 + k % 4]
        texts[k] = f"{texts[k]}\n{'  '.join(quoted).upper()}! {texts[k + 1]}"
    texts += [None, "", " \n ", "kurz und gut", "KURZ\tund gut $", texts[3], texts[3], "ABC # def", "日本語 テキスト", "again " * 250]
    texts.append(" ".join(texts[:40]) + items[2][1])
    docs = [(k, text, ["en", "de", None, ""][k % 4], "clash", "clash", "clash") for k, text in enumerate(texts)]
    return docs, items


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows()[0], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(made_up_rows()[1], "item_id long, text string")


def leaked_places(text, windows):
    words = plain_words(text)
    places, found = set(), set()
    for length in {len(w) for w in windows}:
        for k in range(len(words) - length + 1):
            ids = windows.get(tuple(words[k: k + length]))
            if ids:
                places |= set(range(k, k + length))
                found |= ids
    return places, sorted(found)


@pytest.mark.parametrize("max_chars", [4_000_000, 300])
def test_leaks_equal_a_search_of_all_windows(docs, items, max_chars):
    rows, listed = made_up_rows()
    windows = {}
    for item, text in listed:
        words = plain_words(text)
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[k: k + 10]), set()).add(str(item))
    found = contamination.find_leaks(docs, items, max_chars=max_chars)
    assert found.columns == ["doc_id", "text", "lang", "weight", "part", "n_words", "leaked_spans", "leaked_items"]
    by_id = {r["doc_id"]: r for r in found.withColumn("hits", contamination.hit_words()).collect()}
    assert len(by_id) == len(rows)
    for doc, text, *_ in rows:
        places, ids = leaked_places(text, windows)
        row = by_id[doc]
        spans = [k for s in row["leaked_spans"] for k in range(s["first"], s["last"] + 1)]
        assert (row["n_words"], spans, row["hits"], row["leaked_items"]) == (
            len(plain_words(text)), sorted(places), len(places), ids), doc
    clean = {r["doc_id"] for r in contamination.without_documents(found).collect()}
    assert clean == {doc for doc, text, *_ in rows if not leaked_places(text, windows)[0]} and 10 < len(clean) < len(rows)


def test_leaked_passages_are_cut_out(spark):
    items = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Ñu: The quick, brown FOX! And the quick brown dog."), (2, None), (3, "the quick brown fox")], "doc_id long, text string")
    left = contamination.without_passages(contamination.find_leaks(docs, items))
    assert {tuple(r) for r in left.collect()} == {(1, "Ñu: ! And the quick brown dog."), (2, None), (3, "")}


def test_no_documents_or_no_items(docs, items):
    assert contamination.find_leaks(docs.limit(0), items).count() == 0
    assert contamination.find_leaks(docs, items.limit(0)).where("size(leaked_spans) > 0").count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_sort_of_all_scores(docs, items, longest):
    rows, listed = made_up_rows()

    def features(text):
        words = plain_words(text)
        return [crc32(" ".join(words[k: k + n]).encode()) % 500 for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    corpus, target = [0] * 500, [0] * 500
    for counts, texts in ((corpus, rows), (target, listed)):
        for row in texts:
            for bucket in features(row[1]):
                counts[bucket] += 1
    over, under = sum(corpus) + 500, sum(target) + 500
    gains = [math.floor(1000 * math.log((t + 1) * over / ((s + 1) * under))) for s, t in zip(corpus, target, strict=True)]
    expected = {}
    for doc, text, *_ in rows:
        found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        uniform = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((d for d, row in expected.items() if row[0] >= 20), key=lambda d: (-expected[d][2], d))
    for rank, doc in enumerate(able[: 30 * len(able) // 100]):
        expected[doc][3] = rank + 1
    found = resampling.resample(docs, items, percent=30, seed=7, longest=longest, buckets=500).collect()
    assert {r[0]: list(r[1:]) for r in found} == expected and len(found) == len(rows)


def test_words_of_a_text_in_pieces(monkeypatch):
    text = ("one two-three FOUR " * 50).encode()
    whole = sorted(b for part in resampling.word_buckets(text, 3, 997) for b in part.tolist())
    monkeypatch.setattr(resampling, "PIECE_BYTES", 10)
    assert sorted(b for part in resampling.word_buckets(text, 3, 997) for b in part.tolist()) == whole
    assert len(whole) == 200 + 199 + 198


def test_resampling_of_repeated_and_missing_rows(spark, docs, items):
    assert resampling.resample(docs.limit(0), items).count() == 0
    text = "word " * 30
    rows = [(1, text)] * 7 + [(None, text)] * 3 + [(2, text)] * 3
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), items, percent=50).collect()
    assert len(found) == 13 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert all(r["score"] is None and r["rank"] is None for r in found if r["doc_id"] is None)


def test_kth_smallest_key(spark):
    """Keys with many ties, for every place."""
    keys = [(k % 7, k % 3) for k in range(60)]
    rows = spark.createDataFrame(keys, "a long, b long").cache()
    for k in (1, 2, 17, 30, 59, 60):
        assert resampling.kth_smallest(rows, ["a", "b"], k, pivots=2) == sorted(keys)[k - 1]


def test_filter_audit_equals_running_the_filters(spark, docs):
    rows = made_up_rows()[0]
    labels = [(doc, doc % 2, int(doc % 5 == 0)) for doc in range(0, len(rows), 2)] + [(1, 1, None), (1, 0, None), (None, 1, 1)]
    good = {doc for doc, quality, _ in labels if quality == 1}
    toxic = {doc for doc, _, bad in labels if bad == 1}

    def fails(letter, doc, text):
        text, words = text or "", WORD.findall(text or "")
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(d < doc and (t or "") == text for d, t, *_ in rows),
        }[letter]

    failed = {doc: {x for x in "ABCDE" if fails(x, doc, text)} for doc, text, *_ in rows}
    expected, removed_by = {}, {}
    for part in {row[2] or "" for row in rows}:
        for order in itertools.permutations("ABCDE"):
            left = [row[0] for row in rows if (row[2] or "") == part]
            everyone = list(left)
            for step, letter in enumerate(order):
                out = [d for d in left if letter in failed[d]]
                gone = [d for d in everyone if d not in left and letter in failed[d]]
                left = [d for d in left if letter not in failed[d]]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(out)
                expected[part, "".join(order), step + 1] = [
                    len(left), len(out), len(gone), sum(failed[d] == {letter} for d in everyone),
                    len(good & set(out)), len(toxic & set(out))]
    audit = filter_audit.audit_document_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(r[:3]): list(r[3:]) for r in audit.collect()}
    assert found == {key: [*row, removed_by[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_audit_of_nothing_and_of_repeated_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_document_filters(docs.limit(0), labels).count() == 0
    twice = spark.createDataFrame([(1, "a", None)] * 2 + [(None, "a", None)] + [(2, "a", None)] * 2, "doc_id long, text string, lang string")
    last = filter_audit.audit_document_filters(twice, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"]) == (3, 2)


def test_words_that_share_an_id_get_new_ids(spark, monkeypatch):
    """The first version gives all words one id."""
    monkeypatch.setattr(filter_audit, "dictionary", lambda docs, version: docs.select(
        (F.xxhash64("text") * version).alias("id"), "text"))
    assert filter_audit.dictionary_version(spark.createDataFrame([("a",), ("b",)], "text string")) == 1
