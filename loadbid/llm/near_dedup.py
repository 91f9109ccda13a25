"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

Documents are near-duplicates when the Jaccard similarity of their sets of
distinct word shingles reaches a threshold. Each set gets a sketch: rounds of
hashing throw its shingles into the sketch's bins and keep the least value of
each bin; later rounds fill bins that earlier ones left empty, and the last
rounds fill one bin each, so every coordinate is filled whatever the set's size.
Two sketches agree in a coordinate with a probability equal to the similarity.
Groups of coordinates (bands) become bucket keys; documents that share a bucket
are compared on their full shingle sets, and the links that hold are closed
transitively.

Large groups of copies cost no pairs of all with all. Equal sets count as one
node. In each bucket every node is first compared with one pivot. Only nodes
that are still in different components afterwards are compared with each other,
again pivot by pivot, until each bucket is settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbid.llm.numbering import global_row_numbers
from loadbid.llm.words import mix, slices_of, word_hashes
from loadbid.operators.components import connected_components

SET_KEY = ["set_hi", "set_lo", "n_shingles"]
SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_hi long, set_lo long, bands array<long>"
SALTS = 16  # parts that rows of one pivot are dealt into where they are joined with facts about the pivot


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words within a text, and where each text's runs begin.

    A text with fewer words has one run: all its words. A text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], runs) + np.repeat(firsts[:-1], runs)
    ends = np.repeat(firsts[1:], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    for k in range(width):
        out = mix(out + np.where(at + k < ends, padded[at + k], np.uint64(k + 1)))
    return out, begins


def sketch(shingles: np.ndarray, owner: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """One row of `bins` values for each set; `owner` says to which set a shingle belongs.

    Every set must own a shingle. Shingles may repeat.
    """
    out = np.full((sets, bins), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat, empty = out.reshape(-1), np.ones(sets * bins, dtype=bool)
    shift = np.uint64(64 - int(bins).bit_length() + 1)
    for turn in range(2 * bins):
        if not len(owner):
            break
        value = mix(shingles ^ mix(np.array([turn + 1], dtype=np.uint64)))
        place = (value >> shift).astype(np.int64) if turn < bins else np.full(len(owner), turn - bins)
        place += owner * bins
        free = empty[place]
        np.minimum.at(flat, place[free], value[free])
        empty[place] = False
        open_sets = empty.reshape(sets, bins).any(axis=1)
        left = open_sets[owner]
        shingles, owner = shingles[left], owner[left]
    return out


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of `rows` coordinates; bands in different places never share a key."""
    grouped = sketches.reshape(len(sketches), sketches.shape[1] // rows, rows)
    keys = np.broadcast_to(np.arange(1, grouped.shape[1] + 1, dtype=np.uint64), grouped.shape[:2])
    for r in range(rows):
        keys = mix(keys + grouped[:, :, r])
    return keys


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their owners and their number by text."""
    words, firsts = word_hashes(batch.column("text"))
    shingles, begins = shingle_hashes(words, firsts, width)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    for low, high in zip(begins[:-1], begins[1:], strict=True):
        shingles[low:high].sort()
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], owner[fresh], np.bincount(owner[fresh], minlength=len(begins) - 1)


def _fingerprints(shingles: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """Two 64-bit sums for each set that tell different sets apart."""
    out = np.zeros((2, sets), dtype=np.uint64)
    np.add.at(out[0], owner, mix(shingles + np.uint64(1)))
    np.add.at(out[1], owner, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return out.view(np.int64)


def sketch_documents(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Text hash of each document, and size, 128-bit fingerprint and band keys of its shingle set; no keys for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                shingles, owner, sizes = _sets(batch, width)
                filled = np.flatnonzero(sizes)
                compact = np.searchsorted(filled, owner)
                keys = band_keys(sketch(shingles, compact, len(filled), bands * rows), rows)
                prints = _fingerprints(shingles, owner, len(sizes))
                ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0))))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes.astype(np.int64)),
                    pa.array(prints[0]), pa.array(prints[1]),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.reshape(-1).view(np.int64))),
                ], names=["doc_id", "text_hash", "n_shingles", "set_hi", "set_lo", "bands"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text_hash(text).alias("text_hash"), text).mapInArrow(run, SKETCH_SCHEMA)


def text_hash(text: Column) -> Column:
    """With doc_id, tells rows apart that repeat an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _rows_once(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """`docs` with one row for each doc_id and text. `keys` has doc_id and text_hash of every row: texts move only if some repeat."""
    if keys.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return docs
    return docs.withColumn("_text_hash", text_hash(F.col("text"))).dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """`(node, shingles)`: the distinct shingles of each of `nodes` (node, doc_id, SET_KEY) as 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_of(whole, "text"):
                shingles, owner, sizes = _sets(batch, width)
                prints = _fingerprints(shingles, owner, len(sizes))
                # Another text under the same id belongs to another node.
                own = (prints[0] == batch.column("set_hi").to_numpy()) & (prints[1] == batch.column("set_lo").to_numpy())
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64))),
                ], names=["node", "shingles"]).filter(pa.array(own))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(nodes, "doc_id").select("node", "set_hi", "set_lo", "text").mapInArrow(run, "node long, shingles array<long>")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """`(doc_id, n_shingles, component_id, kept, text_hash)` for every row of `docs` (doc_id, text; other columns are ignored).

    Two documents are linked when their sets of distinct `width`-word shingles
    share at least `percent` % of their union. component_id is the smallest
    doc_id reachable over links, and kept marks that document. A document
    without words or text (also null) is linked with nothing; a row without doc_id
    has no component, links nothing and is kept. Rows that repeat a doc_id with other text are
    documents of their own. With the default bands, a pair that
    just reaches the threshold escapes comparison five times in a million.
    Needs a checkpoint directory.
    """
    sketches = sketch_documents(docs, width, bands, rows).checkpoint()
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    # A node is a distinct set. Nodes are numbered by their smallest doc_id, so the least node of a group holds the least id.
    classes = global_row_numbers(usable.groupBy(*SET_KEY).agg(F.min("doc_id").alias("doc_id")), "doc_id", *SET_KEY, name="node")
    classes = classes.checkpoint()
    pairs = _pivot_pairs(usable.join(classes, ["doc_id", *SET_KEY]).select("node", "bands")).checkpoint()

    members = pairs.select(F.explode(F.array("pivot", "node")).alias("node")).distinct()
    sets = shingle_sets(_rows_once(docs.select("doc_id", "text"), usable), classes.join(members, "node"), width).checkpoint()
    links = _linked(pairs, sets, percent).checkpoint()
    found = connected_components(links, "pivot", "node").checkpoint()
    more = _links_within_groups(pairs, sets, found, percent)
    joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("final"))
    final = found.join(joined, "component", "full").select(
        F.coalesce("node", "component").alias("node"), F.coalesce("final", "component").alias("least"))

    heads = final.join(classes.select(F.col("node").alias("least"), F.col("doc_id").alias("component_id")), "least")
    named = classes.join(heads, "node", "left").select(*SET_KEY, F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(named, SET_KEY, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_hash")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` (doc_id, text, other columns) with one document of each group of near-duplicates; `options` as above.

    Rows with equal doc_id and text count as one, also where both are null. Documents without words stay.
    """
    found = near_duplicates(docs, **options).checkpoint()
    # Texts of one group under the same id: the one with the least hash stays.
    stays = found.where("kept and n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(F.min("text_hash").alias("_stays"))
    gone = found.where("n_shingles > 0 and doc_id is not null").join(stays, "doc_id", "left").where(
        "not kept or text_hash != _stays").select("doc_id", F.col("text_hash").alias("_text_hash")).distinct()
    keyed = _rows_once(docs, found).withColumn("_text_hash", text_hash(F.col("text")))
    return keyed.join(gone, ["doc_id", "_text_hash"], "left_anti").select(*docs.columns)


def _pivot_pairs(nodes: DataFrame) -> DataFrame:
    """Each node of a bucket paired with the bucket's smallest node."""
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    return keyed.join(shared.select("band", "pivot"), "band").where("node != pivot").select("pivot", "node").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return (
        pairs.join(sets.select("node", F.col("shingles").alias("x")), "node")
        .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("y")), "pivot")
        .withColumn("common", F.size(F.array_intersect("x", "y")).cast("long"))
        .where(F.col("common") * 100 >= (F.size("x") + F.size("y") - F.col("common")) * percent)
        .select("pivot", "node")
    )


def _links_within_groups(
    pairs: DataFrame, sets: DataFrame, found: DataFrame, percent: int, block_shingles: int = 1 << 18,
) -> DataFrame:
    """Links `(a, b)` that join components, among nodes that were compared with the same pivot.

    Any two nodes of a bucket share its pivot. A group is split into blocks of
    about `block_shingles` shingles, and a task compares two blocks, so a group
    of any size is shared out. Nodes of one component are not compared, and what a task has
    joined counts as one component there: it gives one link fewer than it joins components.
    """
    labels = found.select("node", F.col("component"))
    placed = (
        pairs.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        .join(sets.select("node", F.size("shingles").alias("n")), "node")
    )
    groups = placed.groupBy("pivot").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"),
    ).where("least < most").select("pivot", "blocks", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        placed.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(groups, ["pivot", "salt"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "component")
        .join(sets, "node")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        component, own = table["component"].to_numpy().copy(), table["own"].to_numpy()
        lists = table["shingles"].combine_chunks()
        begins = lists.offsets.to_numpy()
        shingles = np.unique(lists.values.to_numpy()[begins[0]: begins[-1]], return_inverse=True)[1]
        begins = begins[:-1] - begins[0]
        sizes = np.diff(np.append(begins, len(shingles)))
        marked = np.zeros(len(shingles) + 1, dtype=np.int32)
        first, last = table["i"][0].as_py(), table["j"][0].as_py()
        # The component with the most nodes needs no turn of its own: the others are compared with it.
        values, counts = np.unique(component, return_counts=True)
        turns = np.flatnonzero(component != values[counts.argmax()])
        a, b = [], []
        for k in turns:
            others = component != component[k]
            if first != last:
                others &= own != own[k]
            if not others.any():
                continue
            mine = shingles[begins[k]: begins[k] + sizes[k]]
            marked[mine] = 1
            common = np.add.reduceat(marked[shingles], begins)
            marked[mine] = 0
            close = others & (100 * common >= percent * (sizes + sizes[k] - common))
            joined = np.unique(component[close])
            a += [component[k]] * len(joined)
            b += joined.tolist()
            component[np.isin(component, joined)] = component[k]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long").distinct()
