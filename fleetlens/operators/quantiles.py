"""Exact quantiles from counted values.

Equal values are counted first, so a value that fills half a table is one row. The
counts are then added up in value order, range by range, and the order statistics
around each wanted position are read off and interpolated linearly, as Spark's
``percentile`` does. No task holds a whole group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.order import join_groups, running_total


def _counted(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Each distinct value with its count ``n`` and the ``before`` lower ones."""
    counts = df.where(F.col(value).isNotNull()).groupBy(
        *groups, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("n"))
    return running_total(counts, groups, ["_v"], "n")


def exact_quantiles(df: DataFrame, value: str, qs: list[float], groups: list[str],
                    out: str = "quantiles") -> DataFrame:
    """One row per group with ``out``: the exact, linearly interpolated quantiles of
    the non-null ``value`` at ``qs``. Groups must not be null."""
    counted = _counted(df, value, groups)
    upto = F.col("before") + F.col("n")
    sizes = counted.groupBy(*groups).agg(F.max(upto).alias("_size"))
    placed = join_groups(counted, sizes, groups, "_size")

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("before") <= position) & (position < upto), F.col("_v")))

    places = [(F.col("_size") - 1) * F.lit(q) for q in qs]
    picked = placed.groupBy(*groups, "_size").agg(
        *[at(F.floor(place)).alias(f"_lo{i}") for i, place in enumerate(places)],
        *[at(F.ceil(place)).alias(f"_hi{i}") for i, place in enumerate(places)])
    return picked.select(*groups, F.array(*[
        F.col(f"_lo{i}") + (place - F.floor(place)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
        for i, place in enumerate(places)]).alias(out))


def exact_quantiles_of_column(df: DataFrame, value: str, qs: list[float]) -> list[float] | None:
    """Exact quantiles of a whole column as driver-side scalars, or None when the
    column has no value."""
    counted = _counted(df, value, [])
    upto = F.col("before") + F.col("n")
    size = counted.agg(F.max(upto)).first()[0]
    if not size:
        return None
    places = [(size - 1) * q for q in qs]
    wanted = sorted({f(place) for place in places for f in (math.floor, math.ceil)})
    found = counted.agg(*[F.max(F.when((F.col("before") <= w) & (upto > w), F.col("_v")))
                          for w in wanted]).first()
    value_at = dict(zip(wanted, found, strict=True))
    return [value_at[math.floor(p)] + (p - math.floor(p)) * (value_at[math.ceil(p)]
                                                              - value_at[math.floor(p)])
            for p in places]
