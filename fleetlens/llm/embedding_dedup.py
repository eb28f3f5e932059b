"""Near-duplicate vectors: Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length one, where cosine 0.98 is a distance of 0.2. A
hash table cuts ``PROJECTIONS`` random projections into steps of ``WIDTH``;
vectors that agree in all steps share a bucket, in at least one of ``TABLES``
tables with a probability of 0.99999 at that distance. All pairs in a bucket
get their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected
from fleetlens.llm.storage import stored
from fleetlens.llm.texts import mix
from fleetlens.sources.tables import read_table

TABLES, PROJECTIONS, WIDTH = 32, 10, 1.5
BLOCK = 1000
SEED = 11


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors, scaled to length one."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps tiny and huge vectors exact.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table."""
    draw = np.random.default_rng(SEED)
    lines = draw.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((units @ lines + draw.uniform(0, WIDTH, lines.shape[1])) / WIDTH)
    steps = steps.astype(np.int64).view(np.uint64).reshape(len(units), TABLES, PROJECTIONS)
    keys = np.arange(1, TABLES + 1, dtype=np.uint64) << np.uint64(40)
    keys = np.broadcast_to(keys + np.uint64(units.shape[1]), steps.shape[:2])
    for k in range(PROJECTIONS):
        keys = mix(keys + steps[:, :, k])
    return keys.view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column(1))
        for size in pc.unique(sizes):
            part = batch.filter(pc.equal(sizes, size))
            keys = bucket_keys(_unit(part.column(1)))
            ends = pa.array(np.arange(0, keys.size + 1, TABLES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                ["node", "buckets"])


def _linked(least: float):
    """Compare two blocks of a bucket (or one with itself): each vector's links
    to others, and the smallest vector that it reaches inside the blocks."""
    def run(group: pa.Table) -> pa.Table:
        left, right = group["low"][0].as_py(), group["high"][0].as_py()
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        block, units = group["block"].to_numpy(), _unit(group["embedding"])
        keys = bucket_keys(units)
        table = int(np.flatnonzero((keys == group["bucket"][0].as_py()).all(axis=0))[0])
        others, links, tree = np.flatnonzero(block == right), np.zeros(len(nodes), np.int64), nodes
        for i in np.flatnonzero(block == left).tolist():
            near = others[units[others] @ units[i] >= least]
            if left == right:
                near = near[near > i]
            # A pair counts in the first table that brings it together.
            near = near[~(keys[near, :table] == keys[i, :table]).any(axis=1)]
            if len(near):
                links[i] += copies[near].sum()
                links[near] += copies[i]
                joined = np.unique(np.append(tree[near], tree[i]))
                if len(joined) > 1:
                    tree = np.where(np.isin(tree, joined), joined[0], tree)
        found = links > 0
        return pa.table({"node": nodes[found], "links": links[found], "tree": tree[found]})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links`` (other vectors with the same
    label and a cosine of ``least`` or more), ``component_id`` (smallest id that
    it reaches over links, itself included) and ``kept`` (it is that id).

    Equal vectors of a label stand for one node with a count. A bucket with many
    nodes is cut into blocks of about ``BLOCK``, and each pair of blocks is a
    group of its own, so no task holds a whole bucket.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and vectors with a null label or id, link with nothing. Vectors of different
    lengths never link. Rows that repeat an id count each. Other columns are
    ignored; an empty table gives an empty result.
    """
    sound = (F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).alias("embedding"), F.col(label_col).alias("label"))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    nodes = stored(rows.where("sound").groupBy("label", "embedding").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    buckets = nodes.select("node", "embedding").mapInArrow(
        _hashed, "node long, buckets array<long>").select(
        "node", F.explode("buckets").alias("bucket")).distinct()
    buckets = stored(buckets.join(nodes.select("node", "label"), "node"), "buckets")
    shared = buckets.groupBy("label", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    pairs = buckets.join(shared, ["label", "bucket"]).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("node", "label", "bucket", "block",
                         F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    found = stored(pairs.join(nodes, ["node", "label"]).groupBy(
        "label", "bucket", "low", "high").applyInArrow(
        _linked(least), "node long, links long, tree long"), "links")
    groups = connected(found.select("node", "tree"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", F.lit(True).alias("sound"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"))
    own = F.coalesce("component", "id")
    return rows.join(named, ["label", "embedding", "sound"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
