"""Connected components of a table of links, by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

LINKS = "high long, low long"
#: Links that one task holds in its union-find.
TASK_LINKS = 500_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each node that they reach
    is linked to the smallest node of its tree, and nothing else is kept."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for k in range(0, len(nodes), 50_000):
        part = nodes[k:k + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())],
            ["high", "low"])


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the smallest node next to a common node: its larger
    neighbours (``upward``), or the node itself and its smaller ones."""
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        near = near.unionByName(links.select(F.col("low").alias("node"),
                                             F.col("high").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    if upward:
        moved = near.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = near.join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its
    component; ``component`` is the smallest node that it can reach.

    ``links`` has two columns of integer node ids. Each partition first reduces
    its links to a forest with union-find; the trees are then joined across
    partitions by linking neighbours to their smallest common neighbour, until
    nothing changes. No task or driver holds more than its share of the links.
    Null ids link nothing; an empty table has no components.
    """
    a, b = links.columns[:2]
    trees = stored(links.select(F.greatest(a, b).cast("long").alias("high"),
                                F.least(a, b).cast("long").alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))), "links")
    tasks = trees.count() // TASK_LINKS + 1
    trees = stored(trees.coalesce(tasks).mapInArrow(_forest, LINKS), "trees")
    before, state = None, tasks > 1  # the forest of a single task is complete
    while state != before and state:
        before = state
        trees = stored(_star(_star(trees, upward=True), upward=False), "trees")
        state = tuple(trees.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
    return trees.select(F.col("high").alias("node"), F.col("low").alias("component"))
