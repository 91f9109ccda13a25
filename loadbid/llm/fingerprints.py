"""Document fingerprints that follow edit distance: order min-hash.

A text's pairs of neighbouring units are numbered by occurrence, so a pair that occurs
three times counts as three different items. The first and the last unit are items of their own too.
Units are words. The first word and long ones, and so all of a text in scripts without blanks, are cut into
pairs of characters instead, so that an edit leaves the items around it as they are. A hash deals the items into
slots; the smallest few of a slot, put back into text order and hashed together,
are the slot's mark. Two texts share a mark when they share these items in the
same order, so unlike plain min-hash the likeness falls when passages are
moved or repeated. All steps are SQL expressions on one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbid.llm.numbering import global_row_numbers
from loadbid.llm.quality import words_of

SLOT_BITS = 5
SLOTS = 1 << SLOT_BITS
TUPLE = 2
LONG_WORD = 11  # words with more characters are cut
# An item is one long: the upper bits of its hash, then its place in the text.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1


def _item(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACES).bitwiseOR(place.bitwiseAND(PLACES))


def _characters(word: Column) -> Column:
    """Each character of a word with the one after it."""
    return F.element_at(F.transform(F.array(F.split(word, "")), lambda chars: F.transform(
        chars, lambda c, i: F.concat(c, F.coalesce(F.get(chars, i + 1), F.lit(""))))), 1)


def _units(words: Column) -> Column:
    """The words of a text; the first word and long ones are cut."""
    return F.flatten(F.transform(words, lambda word, k: F.when(
        (k == 0) | (F.length(word) > LONG_WORD), _characters(word)).otherwise(F.array(word))))


def with_order_min_hash(rows: DataFrame, text: str, name: str) -> DataFrame:
    """`rows` with the marks of column `text`: an array of SLOTS ints, null where a slot has no items.

    Null and empty texts have no items. In a text of over 16 million units, places count from 0 again after as many.
    """
    w, pairs, starts, items, least = (f"_{name}_{k}" for k in ("words", "pairs", "starts", "items", "least"))
    hash_of = lambda x: F.shiftright(x, PLACE_BITS)
    slot_of = lambda x: F.shiftrightunsigned(x, 64 - SLOT_BITS)
    steps = rows.withColumn(w, words_of(F.col(text)))
    steps = steps.withColumn(w, F.transform(_units(F.col(w)), lambda x: F.xxhash64(x)))
    # Sorted, equal pairs are neighbours in text order: each run gives the occurrences of one pair.
    with_end = F.when(F.size(w) > 0, F.concat(w, F.array(F.lit(None).cast("long")))).otherwise(F.col(w))
    steps = steps.withColumn(pairs, F.sort_array(F.transform(
        with_end, lambda x, i: _item(F.xxhash64(F.get(w, i - 1), x), i.cast("long")))))
    steps = steps.withColumn(starts, F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0))),
        lambda j: (j == 0) | (hash_of(F.get(pairs, j)) != hash_of(F.get(pairs, j - 1)))))
    steps = steps.withColumn(items, F.when(F.size(pairs) == 0, F.col(pairs)).otherwise(F.sort_array(F.flatten(F.transform(
        F.col(starts), lambda start, k: F.transform(
            F.slice(pairs, start + 1, F.coalesce(F.get(starts, k + 1), F.size(pairs)) - start),
            lambda x, n: _item(F.xxhash64(hash_of(x), n), x)))))))
    # The slot is the top of the hash, so each slot's items are together and the smallest come first.
    steps = steps.withColumn(least, F.filter(
        F.col(items), lambda x, j: (j < TUPLE) | (slot_of(x) != slot_of(F.get(items, j - TUPLE)))))

    def mark(slot: Column) -> Column:
        own = F.transform(F.filter(F.col(least), lambda x: slot_of(x) == slot), lambda x: F.struct(
            x.bitwiseAND(PLACES).alias("place"), hash_of(x).alias("h")))
        ordered = F.transform(F.array_sort(own), lambda x: x["h"])
        return F.when(F.size(own) > 0, F.shiftright(F.xxhash64(ordered), 32).cast("int"))

    marks = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), mark)
    return steps.withColumn(name, marks).drop(w, pairs, starts, items, least)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots with equal marks among those filled in either; 1 for two fingerprints without marks."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    used = F.size(F.filter(both, lambda x: x["a"].isNotNull() | x["b"].isNotNull()))
    same = F.size(F.filter(both, lambda x: x["a"] == x["b"]))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def as_text(marks: Column) -> Column:
    """A fingerprint as text: the marks in hexadecimal, `-` for an empty slot."""
    return F.array_join(F.transform(marks, lambda m: F.coalesce(F.hex(m.cast("long").bitwiseAND(0xFFFFFFFF)), F.lit("-"))), ".")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, of an edited copy, and how alike they are.

    The copy ends in the beginning of the next document by doc_id (the first follows the last)
    instead of its own last quarter. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the next document. Null texts count as
    empty. Of rows that repeat a doc_id the greatest text counts; rows without one are left out.
    Needs a checkpoint directory.
    """
    texts = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text"))
    lengths = texts.select("doc_id", F.length("text").cast("long").alias("n_chars")).checkpoint()
    order = global_row_numbers(lengths, "doc_id", name="place")
    total = lengths.count()
    before = order.select(
        F.col("doc_id").alias("previous"), F.floor(F.col("n_chars") / 4).cast("int").alias("cut"),
        ((F.col("place") + 1) % F.lit(max(total, 1))).alias("place"))
    links = order.join(before, "place").select("doc_id", "previous", "cut")

    placed = texts.join(links, "doc_id")
    heads = placed.select(
        F.col("previous").alias("doc_id"), F.col("doc_id").alias("next_id"), "cut",
        F.expr("substring(text, 1, cut)").alias("head"))
    edited = texts.join(heads, "doc_id").withColumn(
        "edited", F.concat(F.expr("substring(text, 1, length(text) - cut)"), "head"))
    marked = with_order_min_hash(with_order_min_hash(edited, "text", "own"), "edited", "other").select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "own", "other").checkpoint()
    following = marked.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return marked.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
