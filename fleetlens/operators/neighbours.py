"""Exact nearest neighbours within groups, without pairing whole groups.

1. Points at one position share their neighbours, so positions are compared. Of the
   points at a position only the ``k + 1`` smallest ids can be chosen: ties go to the
   smaller id, and one of them may be the point itself.
2. The positions are put in Z-order. The ``k``-th smallest distance to those just
   before and after a position bounds the distance of its ``k``-th neighbour: the
   denser the place, the smaller the bound.
3. Each position meets the candidates in the grid cells that its bound reaches. Cells
   are two to four bounds wide, so a position looks into two cells per coordinate at
   most, and a dense place has small cells.

The work follows the number of points, not the square of a group's or a cell's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.order import join_groups
from fleetlens.session import materialize

# Coordinates that the cells are cut by. More would multiply the cells to look into;
# leaving some out makes cells larger, never wrong.
GRID_COLUMNS = 3
Z_BITS = 60
# Squares this close may have the same root, which then ties.
ROUNDING = 1 + 1e-12


def _z_order(coords: list[str], low: list[float], high: list[float]) -> Column:
    """The coordinates' bits, the highest of each first."""
    bits, code = Z_BITS // len(coords), F.lit(0).cast("long")
    for j, (c, lo, hi) in enumerate(zip(coords, low, high, strict=True)):
        step = F.floor((F.col(c) - lo) / ((hi - lo) or 1.0) * (2**bits - 1)).cast("long")
        for i in range(bits):
            code = code + F.shiftleft(F.shiftright(step, i).bitwiseAND(F.lit(1)),
                                      i * len(coords) + j)
    return code


def _square(a: list[Column], b: list[Column]) -> Column:
    return reduce(Column.__add__, [(x - y) * (x - y) for x, y in zip(a, b, strict=True)])


def near_points(points: DataFrame, groups: list[str], coords: list[str], ident: str, k: int,
                margin: float = 0.0) -> DataFrame:
    """``groups..., ident, near`` for each point whose columns are not null.

    ``near`` lists the other points as ``(square, peer_id)``, by squared Euclidean
    distance and id: all up to the distance of the ``k``-th within rounding, plus
    ``margin`` on the square. Of points at one position, only the ``k + 1`` smallest ids are listed.
    """
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*groups, *coords, ident]])
    pts = materialize(points.select(*groups, *coords, ident).where(present))
    place = [*groups, *coords]
    # A limit per position applies in each task, before the shuffle.
    first = Window.partitionBy(*place).orderBy(ident)
    peers = pts.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k + 1)
    peers = peers.groupBy(*place).agg(F.collect_list(ident).alias("_peers"))

    ends = pts.agg(*[f(c) for f in (F.min, F.max, F.stddev_pop) for c in coords]).first()
    low, high, spread = (list(ends[i:i + len(coords)]) for i in range(0, 3 * len(coords),
                                                                      len(coords)))
    if low[0] is None:
        return pts.select(*groups, ident, F.array().cast(
            f"array<struct<square:double,peer_id:{pts.schema[ident].dataType.simpleString()}>>"
        ).alias("near"))
    around = Window.partitionBy("_range", *groups).orderBy("_z").rowsBetween(-2 * k, 2 * k)
    here = [F.col(c) for c in coords]
    distances = F.array_sort(F.transform(F.collect_list(F.struct(*coords)).over(around),
                                         lambda p: _square([p[c] for c in coords], here)))
    widest = sum((hi - lo) ** 2 for lo, hi in zip(low, high, strict=True)) + 1e-9
    placed = peers.withColumn("_z", _z_order(coords, low, high)).repartitionByRange(
        *groups, "_z").withColumn("_range", F.spark_partition_id())
    bound = F.coalesce(F.get(distances, F.lit(k)), F.lit(widest)) * ROUNDING + margin
    placed = placed.withColumn("_bound", bound).withColumn(
        "_reach", F.greatest(F.sqrt("_bound") * (1 + 1e-9), F.lit(1e-100)))
    placed = materialize(placed.withColumn(
        "_level", F.ceil(F.log2(F.col("_reach") * 2)).cast("int")).drop("_range", "_z"))

    grid = [coords[i] for i in sorted(range(len(coords)), key=lambda i: -(spread[i] or 0.0))]
    grid = grid[:GRID_COLUMNS]
    width = F.pow(F.lit(2.0), F.col("_level"))
    probes = placed.select(*place, "_bound", "_reach", "_level")
    for i, c in enumerate(grid):
        probes = probes.withColumn(f"_g{i}", F.explode(F.sequence(
            F.floor((F.col(c) - F.col("_reach")) / width),
            F.floor((F.col(c) + F.col("_reach")) / width))))
    # Widths are powers of two, so there are few however many rows.
    levels = [r[0] for r in placed.select("_level").distinct().collect()]
    others = placed.select(*groups, *[F.col(c).alias(f"_c_{c}") for c in coords], "_peers",
                           F.explode(F.array(*map(F.lit, levels))).alias("_level"))
    for i, c in enumerate(grid):
        others = others.withColumn(f"_g{i}", F.floor(F.col(f"_c_{c}") / width))
    pairs = probes.join(others, [*groups, "_level", *[f"_g{i}" for i in range(len(grid))]])
    pairs = pairs.withColumn("_sq", _square(here, [F.col(f"_c_{c}") for c in coords])).where(
        F.col("_sq") <= F.col("_bound"))
    found = pairs.groupBy(*place).agg(F.array_sort(F.flatten(F.collect_list(F.transform(
        "_peers", lambda p: F.struct(F.col("_sq").alias("square"), p.alias("peer_id")))))
    ).alias("near"))
    last = F.coalesce(F.get("near", F.lit(k))["square"], F.lit(float("inf"))) * ROUNDING + margin
    found = found.withColumn("_last", last).withColumn("near", F.filter(
        "near", lambda x: x["square"] <= F.col("_last"))).drop("_last")
    sizes = pts.groupBy(*place).agg(F.count("*").alias("_n"))
    met = join_groups(pts, found.join(sizes, place), place, "_n")
    return met.select(*groups, ident, F.filter(
        "near", lambda x: x["peer_id"] != F.col(ident)).alias("near"))


def nearest(points: DataFrame, groups: list[str], coords: list[str], ident: str,
            k: int) -> DataFrame:
    """``groups..., ident, peer_rank, peer_id, distance`` for the ``k`` nearest
    other points of each point (Euclidean over ``coords``; ties by id)."""
    # Squares that differ can have one root, so ties are settled on the distances.
    near = F.array_sort(F.transform("near", lambda x: F.struct(
        F.sqrt(x["square"]).alias("distance"), x["peer_id"].alias("peer_id"))))
    return near_points(points, groups, coords, ident, k).select(
        *groups, ident, F.posexplode(F.slice(near, 1, k)).alias("_at", "_near")).select(
        *groups, ident, (F.col("_at") + 1).alias("peer_rank"), "_near.peer_id", "_near.distance")
