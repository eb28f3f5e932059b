"""Exact ranks and group statistics in groups of any size.

A window partitioned by a group such as ``(type, year)`` or just ``year`` sends the
whole group to one task. ``with_group_ranks`` instead deals all rows to ranges of
the metric, ranks them within ``(range, group)``, and shifts these ranks by the
group's rows in lower ranges. Rows with equal values may lie in several ranges, so
neither a huge group nor a huge tie meets in one task; how many equal values lie in
the neighbouring ranges is then counted in. The ranges are those of Spark's range
shuffle, at every size.

Several groupings of the same metric share one range shuffle. For each prefix ``p``
these columns are added:

* ``{p}n``    -- count of non-null metric values in the row's group,
* ``{p}mean`` -- their mean, ``{p}sd`` their population standard deviation,
* ``{p}rank`` -- 1 + number of group values strictly below the row's value,
* ``{p}le``   -- number of group values less than or equal to the row's value.

Rows with a null group part get nulls everywhere; rows with a null metric get the
group's statistics but null ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import materialize


def _present(keys: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])


def _pieces(ranked: DataFrame, keys: list[str], m: Column, p: str) -> DataFrame:
    """One row per range and group in it: the group's statistics, and what lower and
    higher ranges add to the ranks found inside the range."""
    rank = F.when(m.isNotNull(), F.col(f"{p}rank"))
    le = F.when(m.isNotNull(), F.col(f"{p}le"))
    pieces = ranked.where(_present(keys)).groupBy("_range", *keys).agg(
        F.count(m).alias("n"), F.min(m).alias("lo"), F.max(m).alias("hi"),
        F.min(le).alias("n_lo"), (F.max(le) - F.max(rank) + 1).alias("n_hi"),
        F.avg(m).alias("mean"), F.var_pop(m).alias("var"))
    whole = Window.partitionBy(*keys)
    order = whole.orderBy("_range")
    before = (Window.unboundedPreceding, -1)
    # Equal values at the end of earlier pieces, and at the start of later ones.
    ending = F.sum("n_hi").over(Window.partitionBy(*keys, "hi").orderBy("_range"))
    starting = F.sum("n_lo").over(Window.partitionBy(*keys, "lo").orderBy(F.desc("_range")))
    pieces = pieces.withColumn("ending", ending).withColumn("starting", starting).select(
        "_range", *keys, "lo", "hi",
        F.coalesce(F.sum("n").over(order.rowsBetween(*before)), F.lit(0)).alias("below"),
        F.when(F.lag("hi").over(order) == F.col("lo"), F.lag("ending").over(order)).alias("tie_lo"),
        F.when(F.lead("lo").over(order) == F.col("hi"),
               F.lead("starting").over(order)).alias("tie_hi"),
        F.sum("n").over(whole).alias(f"{p}n"), "n", "mean", "var",
        F.when(F.min("lo").over(whole) == F.max("hi").over(whole), 0.0).alias("flat"))
    mean = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(whole), F.col(f"{p}n"))
    pieces = pieces.withColumn(f"{p}mean", mean)
    square = F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col(f"{p}mean"), 2))
    spread = F.sqrt(F.try_divide(F.sum(square).over(whole), F.col(f"{p}n")))
    return pieces.withColumn(f"{p}sd", F.coalesce("flat", spread)).drop("n", "mean", "var", "flat")


def with_group_ranks(df: DataFrame, metric: str, groupings: dict[str, list[str]]) -> DataFrame:
    """Add the rank and group columns of ``metric`` for each ``prefix: keys``."""
    m = F.col(metric)
    first, *others = groupings.values()
    shared = [k for k in first if all(k in keys for keys in others)]
    hashed = F.xxhash64(*[f.name for f in df.schema if not isinstance(f.dataType, T.MapType)])
    # A fixed number of ranges: adaptive execution would merge them into few large
    # ones, several of which can then meet in one task.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = df.repartitionByRange(ranges, *shared, m, hashed).withColumn(
        "_range", F.spark_partition_id()).repartition("_range")
    for p, keys in groupings.items():
        local = Window.partitionBy("_range", *keys).orderBy(m.asc_nulls_last())
        ranked = ranked.withColumn(f"{p}rank", F.rank().over(local).cast("long")).withColumn(
            f"{p}le", F.count(m).over(local))
    ranked = out = materialize(ranked)
    for p, keys in groupings.items():
        valued = m.isNotNull() & _present(keys)
        lower = F.when(m == F.col("lo"), F.coalesce("tie_lo", F.lit(0))).otherwise(0)
        upper = F.when(m == F.col("hi"), F.coalesce("tie_hi", F.lit(0))).otherwise(0)
        out = out.join(_pieces(ranked, keys, m, p), ["_range", *keys], "left").withColumn(
            f"{p}rank", F.when(valued, F.col("below") + F.col(f"{p}rank") - lower)).withColumn(
            f"{p}le", F.when(valued, F.col("below") + F.col(f"{p}le") + upper)).drop(
            "lo", "hi", "below", "tie_lo", "tie_hi")
    return out.drop("_range")


def average_rank_fraction(prefix: str = "_g") -> Column:
    """Average 1-based position of the value (ties share the mean position)
    divided by the group count: a percentile in (0, 1]."""
    return (F.col(f"{prefix}rank") + F.col(f"{prefix}le")) / 2.0 / F.col(f"{prefix}n")


def zscore(metric: str, prefix: str = "_g") -> Column:
    """(value - group mean) / group population sd; null when sd is 0."""
    sd = F.col(f"{prefix}sd")
    return F.when(F.col(metric).isNotNull() & (sd > 0),
                  (F.col(metric) - F.col(f"{prefix}mean")) / sd)
