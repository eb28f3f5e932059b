"""Running totals in a global order, and joins to groups of any size.

A window over a whole group puts the group in one task. ``running_total``
instead deals the rows to ranges of ``(group, order)``, adds up within each
range, and shifts every range by the total of the group's lower ranges.
``join_groups`` brings one value per group back to the group's rows, also when
a few groups hold most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

# A group up to this size may meet its value in one task.
HOT_ROWS = 1_000_000
SPREAD = 4096


def running_total(df: DataFrame, groups: list[str], order: list[str | Column], amount: str,
                  out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same group that
    come earlier in ``order``.

    Rows that are equal in ``groups`` and ``order`` share a range, so count
    repeated values first and pass one row for each. Groups must not be null.
    """
    ranged = materialize(df.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()))
    lower = Window.partitionBy(*groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row for each range and each group in it.
    pieces = ranged.groupBy(*groups, "_range").agg(F.sum(amount).alias("_piece")).select(
        *groups, "_range", F.coalesce(F.sum("_piece").over(lower), F.lit(0)).alias("_lower"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return ranged.withColumn(out, F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(
        pieces, [*groups, "_range"]).withColumn(out, F.col(out) + F.col("_lower")).drop(
        "_range", "_lower")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str,
                hot: int = HOT_ROWS) -> DataFrame:
    """Left join ``rows`` to ``groups``, which has one row for each value of
    ``keys`` with the number of its rows in ``size``.

    Groups of more than ``hot`` rows are broadcast: there are fewer of them than
    the rows divided by ``hot``. Their rows, and those with a null key, are then
    spread over all tasks while the others meet their groups in a shuffle.
    """
    values = [c for c in groups.columns if c not in keys]
    large = groups.where(F.col(size) > hot).select(
        *keys, F.struct(*values).alias("_large"))
    small = groups.where(F.col(size) <= hot).select(
        *keys, F.struct(*values).alias("_small"), F.lit(0).alias("_spot"))
    alone = F.col("_large").isNotNull()
    for key in keys:
        alone = alone | F.col(key).isNull()
    spot = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SPREAD)).cast("int") + 1
    met = rows.join(F.broadcast(large), keys, "left").withColumn(
        "_spot", F.when(alone, spot).otherwise(0)).join(small, [*keys, "_spot"], "left")
    return met.select(*[F.col(c) for c in rows.columns],
                      *[F.coalesce(F.col("_large")[v], F.col("_small")[v]).alias(v)
                        for v in values])
