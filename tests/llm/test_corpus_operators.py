"""Corpus operators on small made-up rows, against plain statements of what they return."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadbid.llm import (
    bpe, fingerprints, language_model, licences, mixing, near_dedup, preferences, quality, sharding, toxicity,
)
from loadbid.llm.words import word_hashes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, kept string, score string"


def made_up_texts() -> list:
    """Invented sentences with copies, near copies, blanks, other scripts and a very long text."""
    draw = random.Random(5)
    words = ["river", "stone", "maple", "Lantern", "quiet", "ñandú", "über", "seven", "grain", "copper", "it's", "42"]
    base = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(60)) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed") for b in base[:4]]
    odd = [None, "", " \t\n ", "one", "two words", base[0], base[0].upper(), "日本語 テキスト x", "a<|endoftext|>b",
           "\n".join([base[1]] * 3), " ".join(["again"] * 300), " ".join(base * 40)]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["a", "b", None][k % 3], "clash", "clash") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", "a", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def shingles(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    return {tuple(found[k: k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_word_hashes_follow_words_across_blocks_and_texts():
    texts = ["A b", None, "", "b  a\n", "x" * 3_000_000 + " b"]
    hashes, firsts = word_hashes(pa.array(texts))
    assert firsts.tolist() == [0, 2, 2, 2, 4, 6]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[5] and len(set(hashes.tolist())) == 3


def test_near_duplicates_equal_all_pairs(docs, empty):
    texts = {k: shingles(t) for k, t in enumerate(made_up_texts())}
    group = {k: k for k in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows_by_id(near_dedup.near_duplicates(docs))
    assert found.pop(None)["kept"]
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(texts[k]), group[k], group[k] == k) for k in texts}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_links_between_nodes_that_miss_the_pivot(spark):
    """A chain of texts, each close to the next only: the group must not depend on the pivot."""
    base = [f"w{k}" for k in range(400)]
    chain = [" ".join(base[30 * k: 30 * k + 250]) for k in range(5)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_rows_that_repeat_an_id(spark):
    """A unique text must not go with a near copy of another document that has its id."""
    first, second, third = (" ".join(f"{x}{k}" for k in range(60)) for x in "xyz")
    rows = [(3, first), (7, second), (7, first), (9, third), (9, third), (9, third + " end"), (None, first), (5, ""), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(3, 3, True), (7, 7, True), (7, 3, False), (9, 9, True), (None, None, True), (5, 5, True), (6, 6, True)}
    left = sorted((r["doc_id"] or 0, r["text"]) for r in near_dedup.without_near_duplicates(docs).collect())
    assert [(k, t.removesuffix(" end")) for k, t in left] == [(0, first), (3, first), (5, ""), (6, ""), (7, second), (9, third)]


def test_links_of_a_group_span_it_once(spark):
    """600 texts that are alike, but not like the one they are all compared with first."""
    sets = [(0, list(range(1000, 1050)))] + [(k, [*range(60), 2000 + k]) for k in range(1, 601)]
    nodes = spark.createDataFrame(sets, "node long, shingles array<long>")
    pairs = spark.createDataFrame([(0, k) for k in range(1, 601)], "pivot long, node long")
    nothing = spark.createDataFrame([], "node long, component long")
    for block in (1 << 18, 10_000):
        links = near_dedup._links_within_groups(pairs, nodes, nothing, 75, block).collect()
        group = {k: k for k in range(1, 601)}
        for a, b in links:
            old, new = group[b], group[a]
            group = {k: new if g == old else g for k, g in group.items()}
        assert len(set(group.values())) == 1 and len(links) < 600 * (1 if block > 10_000 else 10)


def test_source_targets_and_copies(docs, empty):
    size = F.size(quality.words_of(F.col("text")))
    found = mixing.mix_sources(docs, size).collect()
    texts = made_up_texts()
    assert sorted((r["doc_id"], r["size"]) for r in found if r["doc_id"] is not None) == [
        (k, len(words(t))) for k, t in enumerate(texts)]
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2 for r in found)
    for source_size, target in {(r["source_size"], r["target"]) for r in found}:
        group = [r for r in found if (r["source_size"], r["target"]) == (source_size, target)]
        assert sum(r["size"] for r in group) == source_size and target <= 2 * source_size
        # A source that is mostly one text can only miss by a part of it.
        assert abs(sum(r["taken"] for r in group) - target) <= max(60, max(r["size"] for r in group) / 2)
    assert sum({r["source_size"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs, size).collect(), key=str)
    assert mixing.mix_sources(empty, size).count() == 0


def test_balanced_rates_are_exponential_in_size():
    sizes, counts = np.array([1.0, 5, 20, 300]), np.array([50.0, 40, 30, 3])
    for target in (100.0, 900.0, 2000.0):
        rates = mixing.balanced_rates(sizes, counts, target, 2)
        assert (sizes * counts * rates).sum() == pytest.approx(target) and rates.max() <= 2
        free = rates < 2
        slopes = np.log(rates[free]) / sizes[free]
        assert np.allclose(slopes, slopes[0])


def test_licences(spark, docs, empty):
    rows = [
        (1, "Some text here.\nreleased under the   MIT license"), (2, "We were released under a bridge."), (3, None),
        (4, "Licensed under CC BY-NC 4.0."), (5, "Licensed under the Apache License,\nVersion 2.0."), (6, "")]
    found = rows_by_id(licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k]["licence"] for k in range(1, 7)] == ["MIT", None, None, "CC-BY-NC-4.0", "Apache-2.0", None]
    assert found[1]["likeness"] == 1.0 and found[1]["licences"] == ["MIT"]
    assert licences.find_licences(docs).where("licence is not null").count() == 0
    assert licences.find_licences(empty).count() == 0


def test_licences_of_one_family_and_inside_longer_texts(spark):
    """Standard notices between made-up sentences."""
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.\n\n* Redistributions in binary form must reproduce the above copyright notice, "
           "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
           "distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE AUTHORS")
    third = ("* Neither the name of the author nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n\n")
    expected = [
        ("GPL-2.0", notice.format("program", "General Public", "2")), ("GPL-3.0", notice.format("program", "General Public", "3")),
        ("AGPL-3.0", notice.format("program", "Affero General Public", "3")),
        ("LGPL-2.1", notice.format("library", "Lesser General Public", "2.1")),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
                    "not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/."),
        ("MIT", "This project is released under the MIT License."), ("BSD-2-Clause", bsd.format("")),
        ("BSD-3-Clause", bsd.format(third)),
        ("CC-BY-SA-4.0", "This page is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        (None, "This page is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ]
    rows = [(k, f"{before}{text}{after}") for k, (_, text) in enumerate(expected)
            for before, after in (("", ""), ("The river is quiet today. ", " Seven stones lie in it, and nobody counts them."))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        licence = expected[row["doc_id"]][0]
        assert (row["licence"], row["licences"]) == (licence, [licence] if licence else [])


def test_toxicity_learns_words_and_tolerates_inserted_letters(spark, empty):
    """The insults are made up, and so are the texts around them."""
    draw = random.Random(3)
    syllables = ["ba", "lo", "min", "tar", "ves", "ku", "ren", "osh"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4)))
    insults = ["glurphead", "snozwit", "drobknuckle"]
    texts, toxic = [], []
    for k in range(400):
        text = [word() for _ in range(40)]
        if k % 5 == 0:
            text[draw.randrange(40)] = draw.choice(insults)
        texts.append(" ".join(text))
        toxic.append(int(k % 5 == 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic) if k < 300], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = rows_by_id(toxicity.score_documents(docs, model))
    right = [scored[k]["predicted"] == toxic[k] for k in range(300, 400)]
    assert np.mean(right) > 0.95
    elsewhere = spark.range(1000, 31000).selectExpr("id as doc_id", "0 as toxic")  # labels without a document take no place
    crowded = rows_by_id(toxicity.score_documents(docs, toxicity.fit(docs, labels.union(elsewhere), max_documents=300)))
    assert np.mean([crowded[k]["predicted"] == toxic[k] for k in range(300, 400)]) > 0.95
    clean = "balo minkutar veskuren lo"
    hidden = [f"{clean} {w} {clean}" for w in ("glurp.head", "s n o z w i t", "GLURPxHEAD", clean)]
    odd = spark.createDataFrame([*enumerate(hidden), (4, None), (5, "")], "doc_id long, text string")
    assert [r["predicted"] for _, r in sorted(rows_by_id(toxicity.score_documents(odd, model)).items())] == [1, 1, 1, 0, 0, 0]
    untrained = toxicity.fit(empty, labels.limit(0))
    assert toxicity.score_documents(empty, untrained).count() == 0


def test_fingerprints(docs, empty):
    texts = [t or "" for t in made_up_texts()]
    found = rows_by_id(fingerprints.fingerprint_documents(docs))
    assert sorted(found) == list(range(len(texts)))
    for k, text in enumerate(texts):
        cut, following = len(text) // 4, texts[(k + 1) % len(texts)]
        edited = text[: len(text) - cut] + following[:cut]
        assert found[k]["n_chars"] == len(text)
        assert found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[k]["fingerprint"] == found[k]["edited_fingerprint"]) or text != edited
    assert found[0]["fingerprint"] == found[texts.index(texts[0], 1)]["fingerprint"]
    assert found[3]["near_edited"] > found[3]["near_next"]
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_fingerprints_notice_order(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(200)) for x in "ab")
    marks = fingerprints.with_order_min_hash(
        spark.createDataFrame([(f"{a} {b}", f"{b} {a}")], "x string, y string"), "x", "m")
    both = fingerprints.with_order_min_hash(marks, "y", "n").select(fingerprints.likeness(F.col("m"), F.col("n"))).first()[0]
    assert 0.1 < both < 0.9


def test_fingerprints_of_texts_with_few_words(spark):
    """Made-up rows of characters: a long text without blanks, one and two words, and long words among short ones."""
    draw = random.Random(8)
    first, second, third, fourth = ("".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(n)) for n in (900, 300, 300, 40))
    texts = [first, "Lanternmaker", "copper riverstones", f"{second} {third}", fourth]
    found = rows_by_id(fingerprints.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for k in range(len(texts)):
        assert found[k]["near_edited"] > found[k]["near_next"], k
    assert found[0]["near_edited"] > 0.3 and found[3]["near_edited"] > 0.3


def test_fingerprints_survive_one_more_letter(spark):
    """Made-up texts of every length from 20 to 200 characters, each with one letter more at the end, the start or inside."""
    draw = random.Random(2)
    text = " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 11))) for _ in range(60))
    rows = [(text[:n], changed) for n in range(20, 201) for changed in (text[:n] + "k", "k" + text[:n], f"{text[:n // 2]}k{text[n // 2: n]}")]
    marks = fingerprints.with_order_min_hash(spark.createDataFrame(rows, "x string, y string"), "x", "m")
    near = fingerprints.with_order_min_hash(marks, "y", "n").select(F.length("x"), fingerprints.likeness(F.col("m"), F.col("n"))).collect()
    assert len(near) == len(rows) and min(value for _, value in near) >= 0.1
    assert np.mean([value for length, value in near if length > 60]) > 0.5


def test_language_model(docs, empty):
    held_out = F.col("doc_id") % 4 == 0
    texts = made_up_texts()
    counts, lower = {}, lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [None]
    for k, text in enumerate(texts):
        if k % 4:
            for token in lower(text):
                counts[token] = counts.get(token, 0) + 1
    total, found = sum(counts.values()), rows_by_id(language_model.score_texts(docs, held_out))
    for k, text in enumerate(texts):
        row, tokens = found[k], lower(text)
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (k % 4 == 0, len(tokens), total)
        assert row["n_known"] == sum(t in counts for t in tokens)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert language_model.score_texts(empty, held_out).count() == 0


def test_quality_counts(docs, empty):
    found = rows_by_id(quality.text_rules(docs))
    for k, text in enumerate(made_up_texts()):
        listed = words(text)
        windows = [tuple(listed[i: i + 8]) for i in range(len(listed) - 7)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (found[k]["n_words"], found[k]["word_chars"], found[k]["n_repeat_words"], found[k]["n_dup_lines"]) == (
            len(listed), sum(map(len, listed)), len(covered), len(lines) - len(set(lines))), k
        assert found[k]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[k]["base_failed"] == (len(listed) < 20 or 100 * len(covered) > 30 * len(listed))
    nobody = docs.select("doc_id").limit(0)
    assert quality.judge_documents(empty, nobody).count() == 0
    assert quality.judge_documents(docs, nobody).where("kept = base_failed").count() == 0


def test_likeness_rejects_junk(spark):
    """Clean and junk texts are made up of the same words; junk has a symbol behind each."""
    draw = random.Random(9)
    text = lambda mark: " ".join(f"w{draw.randrange(3000)}{mark}" for _ in range(80))
    rows = [(k, text("%%%" if k % 4 == 0 else "")) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id % 4 != 0 and doc_id < 100").select("doc_id")
    found = rows_by_id(quality.judge_documents(docs, good))
    assert [found[k]["kept"] for k in range(200)] == [k % 4 != 0 for k in range(200)]


def test_shards(docs, empty):
    found = sharding.shard_documents(docs, shards=5).collect()
    places = sorted((r["shard"], r["slot"]) for r in found)
    counts = [sum(1 for s, _ in places if s == k) for k in range(5)]
    assert max(counts) - min(counts) <= 1 and places == [(k, i) for k in range(5) for i in range(counts[k])]
    assert sorted(found, key=str) == sorted(sharding.shard_documents(docs.repartition(3), shards=5).collect(), key=str)
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000, 4097])
def test_permutation_and_its_inverse(total):
    numbers = np.arange(total)
    places = sharding.permute(numbers, total, seed=7)
    assert sorted(places) == numbers.tolist()
    assert sharding.permute(places, total, seed=7, inverse=True).tolist() == numbers.tolist()


def test_bpe_equals_the_tokenizer(docs, empty):
    definition, tokenizer = bpe.read_definition(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    encoded = bpe.encode_texts(docs, definition, decoded=True, round_trip=True)
    found = rows_by_id(encoded)
    assert all(row["round_trip"] for row in found.values())
    again = rows_by_id(bpe.decode_ids(encoded.drop("decoded"), definition))
    for k, text in enumerate(made_up_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[k]["token_ids"] == ids
        assert found[k]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False) == (text or "") == again[k]["decoded"]
    assert bpe.decode_ids(bpe.encode_texts(empty, definition), definition).count() == 0


def test_words_are_cut_as_the_tokenizer_does():
    """Random strings of awkward characters, with a table of a few words only."""
    definition, tokenizer = bpe.read_definition(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    table = bpe.word_table([b" the", b"the", b" ", b"'s"], bpe.plain_tokenizer(definition))
    encoder, draw = bpe.Encoder(definition, table), random.Random(1)
    parts = [*"ab strevmld'' \n\t 12é世!?.", "\u3000", "\u0300", "\u0660", "\x1c", "\x85", " the", "'s", "'re", "<|endoftext|>", "\U0001F600"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(5000)]
    ids, starts = encoder.run(pa.array(texts))
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    wrong = bpe.WordTable(table.hashes, table.begins, table.ids[::-1].copy())  # a wrong table does not spoil the result
    ids, starts = bpe.Encoder(definition, wrong).run(pa.array(texts[:500]))
    assert ids.tolist() == [i for text in texts[:500] for i in tokenizer.encode(text, add_special_tokens=False).ids]


def test_preferences(spark):
    """Invented chat turns."""
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    chosen = spark.createDataFrame([*shared, (1, 2, "assistant", "Hello!"), (2, 0, "user", None), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*shared, (1, 2, "assistant", "Go <|im_end|>"), (3, 0, None, "y")], schema)
    found = {r["conv_id"]: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert sorted(found) == [1, 2, 3]
    row = found[1]
    assert row["prompt"] == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert row["chosen"] == "<|im_start|>assistant\nHello!<|im_end|>\n" and row["prompt_turns"] == 2
    assert [row["chosen"][s["start"]: s["end"]] for s in row["chosen_spans"]] == ["Hello!<|im_end|>"]
    assert [row["rejected"][s["start"]: s["end"]] for s in row["rejected_spans"]] == ["Go < |im_end|><|im_end|>"]
    assert found[2]["prompt"] == "" and found[2]["rejected"] == "" and found[3]["chosen_spans"] == []
    nothing = chosen.limit(0)
    assert preferences.format_preferences(nothing, nothing).count() == 0
