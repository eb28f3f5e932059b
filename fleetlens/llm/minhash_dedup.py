"""Near-duplicate documents: SuperMinHash signatures, banding, confirmation on
whole shingle sets, and union-find grouping.

A document's set holds its distinct runs of ``words`` words. Two documents are
linked when their sets' Jaccard similarity is at least ``percent`` / 100.

SuperMinHash gives each element a permutation of the signature's slots; the
element competes for slot ``p[j]`` at level ``j``, and a lower level always
wins. Slots fill at the first levels when a text is long, so the work stops
early. The permutations here are ``a + j * b`` modulo the prime number of
slots: any two slots meet any two levels equally often, which is what the
lower variance of the estimate rests on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected
from fleetlens.llm.storage import rows_of, stored
from fleetlens.llm.texts import mix, shingle_sets, text_chunks
from fleetlens.sources.tables import read_table

SLOTS = 251
ROWS, BANDS = 6, 41
#: Bands take scattered slots: the few elements of a small set win evenly spaced ones,
#: and one of them could otherwise sit in every band.
_SCATTERED = np.random.default_rng(11).permutation(SLOTS)[:ROWS * BANDS]
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_INVERSE = np.array([0] + [pow(b, -1, SLOTS) for b in range(1, SLOTS)])
_FIRST_LEVELS = 12
#: A block holds about so many sets, and fewer if they are large.
BLOCK_SETS, BLOCK_SHINGLES = 250, 1_000_000


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row per set; ``bounds`` says where each
    set's elements begin. Equal slots of two rows estimate the similarity."""
    n = len(bounds) - 1
    out = np.full(n * SLOTS, _EMPTY)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    drawn = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
    shift = ((drawn >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS - 1)).astype(np.int64)

    def value(element, level):
        level = np.atleast_1d(np.asarray(level, np.uint64))
        rank = mix(element + (level + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        return (level << np.uint64(56)) | (rank >> np.uint64(8))

    for level in range(_FIRST_LEVELS):
        slot = owner * SLOTS + (shift + level * step) % SLOTS
        free = out[slot] == _EMPTY
        np.minimum.at(out, slot[free], value(elements[free], level))
        open_sets = (out.reshape(n, SLOTS) == _EMPTY).any(axis=1)
        left = open_sets[owner]
        if not left.any():
            break
        elements, owner, shift, step = elements[left], owner[left], shift[left], step[left]
    else:
        # What is still open are small sets: take all their levels at once.
        out = out.reshape(n, SLOTS)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist() + [len(owner)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            level = (np.arange(SLOTS) - shift[a:b, None]) * _INVERSE[step[a:b], None] % SLOTS
            out[owner[a]] = value(elements[a:b, None], level).min(axis=0)
    return out.reshape(n, SLOTS)


def _band_keys(rows: np.ndarray) -> np.ndarray:
    parts = rows[:, _SCATTERED].reshape(len(rows), BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    keys = np.broadcast_to(keys, parts.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + parts[:, :, k])
    return keys.view(np.int64)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                elements, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                full = sizes > 0
                keys = np.zeros((len(sizes), 2), np.int64)
                bands = np.zeros((0, BANDS), np.int64)
                if full.any():
                    at = bounds[:-1][full]
                    for k, part in enumerate((elements, mix(elements + np.uint64(77)))):
                        keys[full, k] = np.add.reduceat(part, at).view(np.int64)
                    bands = _band_keys(signatures(elements, np.append(at, bounds[-1])))
                ends = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes),
                     pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(bands.ravel()))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _linked(words: int, percent: int):
    """Compare two blocks of sets (or one with itself): confirmed links that join
    all sets which are connected inside the blocks."""
    def run(group: pa.Table) -> pa.Table:
        left, right = group["low"][0].as_py(), group["high"][0].as_py()
        nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        parts = [shingle_sets(data, offsets, words)
                 for _, _, data, offsets in text_chunks(group["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
        names, places = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        sets = np.split(places, np.cumsum(sizes)[:-1])
        marked, tree = np.zeros(len(names), bool), np.arange(len(nodes))
        others, links = np.flatnonzero(block == right), []
        for i in np.flatnonzero(block == left).tolist():
            # Sets that are connected already need no comparison.
            near = others[(tree[others] != tree[i])
                          & (100 * np.minimum(sizes[others], sizes[i])
                             >= percent * np.maximum(sizes[others], sizes[i]))]
            near = near[(bands[near] == bands[i]).any(axis=1)]
            if not len(near):
                continue
            marked[sets[i]] = True
            both = np.array([np.count_nonzero(marked[sets[k]]) for k in near])
            marked[sets[i]] = False
            near = near[(both > 0) & (100 * both >= percent * (sizes[i] + sizes[near] - both))]
            if len(near):
                trees, first = np.unique(tree[near], return_index=True)
                links += [(nodes[i], nodes[k]) for k in near[first]]
                tree[np.isin(tree, trees)] = tree[i]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"node": pairs[:, 0], "other": pairs[:, 1]})
    return run


def _blocks(sets: str, shingles: str) -> Column:
    """The number of blocks for so many sets with so many shingles in all."""
    return F.ceil(F.greatest(F.col(sets) / BLOCK_SETS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def compared(nodes: DataFrame) -> DataFrame:
    """``node, part, bucket, block, low, high``: the groups in which nodes meet.
    Any two nodes that share a bucket are together in at least one group."""
    rows = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n"),
        F.sum("size").alias("shingles")).where("n > 1")
    rows = stored(rows.join(shared, "bucket").select(
        "node", "size", "first", F.struct("bucket", _blocks("n", "shingles").alias("blocks"))
        .alias("unit")), "buckets")
    parts = connected(rows.select("node", "first").distinct())
    placed = stored(rows.groupBy("node").agg(
        F.first("size").alias("size"), F.collect_list("unit").alias("units"),
        F.sum("unit.blocks").alias("apart")).join(parts, "node", "left").withColumn(
        "part", F.coalesce("component", "node")).drop("component"), "parts")
    # A part is compared as a whole or bucket by bucket, whichever moves less.
    totals = placed.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("size").alias("shingles"), F.sum("apart").alias("apart"))
    totals = totals.withColumn("blocks", _blocks("n", "shingles")).select(
        "part", "blocks", (F.col("n") * F.col("blocks") <= F.col("apart")).alias("whole"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("bucket"), "blocks"))
    met = placed.join(totals, "part").select(
        "node", "part", F.explode(F.when(F.col("whole"), whole).otherwise(F.col("units")))
        .alias("unit")).select("node", "part", "unit.*")
    met = met.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("node", "part", "bucket", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id that it reaches over links, itself included)
    and ``kept`` (it is that smallest id).

    Documents with equal sets are grouped first and stand for one node, so
    exact copies cost nothing more. A signature's bands put nodes into buckets,
    and every two nodes that share a bucket are compared on whole sets, unless
    their sizes rule a link out or other links connect them already. Many nodes
    are cut into blocks, and each pair of blocks is a group of its own, so no
    task holds a whole family of near copies.

    At similarity 0.8 two nodes share no band with a probability of 4e-6.

    Null and empty texts, and texts of white space, have no shingles and link
    with nothing. A row with a null id has a null ``component_id`` unless equal
    or linked texts have ids. Rows that repeat an id count as one node for each
    text. Columns other than the two named are ignored; an empty table gives an
    empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    sketch = stored(source.mapInArrow(
        _sketches(words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches")
    nodes = stored(sketch.where("n_shingles > 0 and id is not null").groupBy(
        "set_a", "set_b").agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"),
                              F.first("bands").alias("bands")).drop("set_a", "set_b"), "nodes")
    met = stored(compared(nodes), "blocks")
    texts = rows_of(source, "id", met.select("node").distinct()).select(
        F.col("id").alias("node"), "text")
    found = met.join(nodes.select("node", "bands"), "node").join(texts, "node").groupBy(
        "part", "bucket", "low", "high").applyInArrow(
        _linked(words, percent), "node long, other long")
    groups = connected(found)

    ids = sketch.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    ids = ids.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"),
                     F.lit(True).alias("full"))
    out = sketch.select("id", "n_shingles", "set_a", "set_b",
                        (F.col("n_shingles") > 0).alias("full")).join(
        ids, ["set_a", "set_b", "full"], "left")
    own = F.when(F.col("full"), F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                      F.coalesce(own == F.col("id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, on runs of four words."""
    return near_duplicates(read_table(spark, root, "documents"), words=4, percent=80)
