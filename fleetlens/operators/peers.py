"""Peer statistics: percentiles, z-scores, ranks and widened peer pools.

The metric ``m`` is CO2 per km; lower is better, so ranks ascend. A row whose
group key has a null part, or whose metric is null, gets a null result and is
not counted in its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import average_rank_fraction, with_group_ranks, zscore

PEER_KEYS = ["type", "size_bucket", "age_bucket", "year"]
METRIC = "co2_per_km"


def with_peer_scores(df: DataFrame, keys: list[str] | None = None, metric: str = METRIC,
                     percentile_out: str = "percentile_co2", zscore_out: str = "zscore_co2", size_out: str | None = None,
                     rank_out: str | None = None) -> DataFrame:
    """Percentile (average rank / n), population z-score and, if named, size and
    rank within ``keys``."""
    keys = keys or PEER_KEYS
    return _scored(with_group_ranks(df, metric, {"_p": keys}), metric, percentile_out,
                   zscore_out, size_out, rank_out)


def _scored(stats: DataFrame, metric: str, percentile_out: str, zscore_out: str,
            size_out: str | None = None, rank_out: str | None = None) -> DataFrame:
    stats = (stats.withColumn(percentile_out,
                              F.when(F.col(metric).isNotNull(), average_rank_fraction("_p")))
                  .withColumn(zscore_out, zscore(metric, "_p")))
    if rank_out:
        stats = stats.withColumn(rank_out, F.col("_prank").cast("int"))
    if size_out:
        stats = stats.withColumn(size_out, F.col("_pn"))
    return stats.drop("_pn", "_pmean", "_psd", "_prank", "_ple")


def with_rank(df: DataFrame, keys: list[str], out: str, metric: str = METRIC) -> DataFrame:
    """1 + number of strictly smaller values in the group (ties share, gaps follow)."""
    return _ranked(with_group_ranks(df, metric, {"_r": keys}), "_r", out)


def _ranked(stats: DataFrame, prefix: str, out: str) -> DataFrame:
    return stats.withColumn(out, F.col(f"{prefix}rank").cast("int")).drop(
        *[f"{prefix}{c}" for c in ("n", "mean", "sd", "rank", "le")])


def with_scores_and_ranks(df: DataFrame, peer_keys: list[str] | None = None,
                          metric: str = METRIC) -> DataFrame:
    """Peer percentile and z-score, rank in type and rank in the year, in one pass."""
    stats = with_group_ranks(df, metric, {
        "_p": peer_keys or PEER_KEYS, "_t": ["type", "year"], "_y": ["year"]})
    scored = _scored(stats, metric, "percentile_co2", "zscore_co2")
    return _ranked(_ranked(scored, "_t", "rank_in_type"), "_y", "rank_global")


def with_rank_in_type(df: DataFrame, metric: str = METRIC) -> DataFrame:
    return with_rank(df, ["type", "year"], "rank_in_type", metric)


def with_rank_global(df: DataFrame, metric: str = METRIC) -> DataFrame:
    return with_rank(df, ["year"], "rank_global", metric)


def with_peer_anomaly(df: DataFrame, low: float = 0.05, high: float = 0.95,
                      min_group: int = 5) -> DataFrame:
    """``peer_flag``: the percentile is below ``low`` or above ``high``.

    Null when the percentile is null or the group has fewer than
    ``min_group`` values (a small group's untied worst member always scores
    1.0). ``group_size`` is the group's count of non-null values.
    """
    scored = with_peer_scores(df, size_out="group_size")
    p = F.col("percentile_co2")
    flag = F.when(p.isNotNull() & (F.col("group_size") >= min_group),
                  (p < low) | (p > high))
    return scored.withColumn("peer_flag", flag)


def with_peer_fallback(df: DataFrame, min_group: int = 5,
                       metric: str = METRIC) -> DataFrame:
    """Benchmark rows of small peer groups against a widened pool.

    A home group ``(type, size_bucket, age_bucket, year)`` with fewer than
    ``min_group`` values is small. A small group's rows are scored within the
    pool of the same type, size band and year whose age band is within one of
    theirs. Pools are formed by copying every row into the pools of its own
    and the two neighbouring age bands, but only pools centred on a small
    group are built, so the copy stays proportional to the small groups.
    """
    home = with_peer_scores(df, size_out="_home_n",
                            percentile_out="_home_pct", zscore_out="_home_z")
    small = (home.where(F.col("_home_n") < min_group)
                 .select(*PEER_KEYS).distinct()
                 .withColumnRenamed("age_bucket", "_centre"))
    members = (df.where(F.col("type").isNotNull() & F.col("size_bucket").isNotNull()
                        & F.col("age_bucket").isNotNull())
                 .withColumn("_centre", F.explode(F.array(
                     F.col("age_bucket") - 1, F.col("age_bucket"), F.col("age_bucket") + 1)))
                 .join(small, ["type", "size_bucket", "year", "_centre"], "left_semi"))
    pooled = with_peer_scores(members, keys=["type", "size_bucket", "year", "_centre"],
                              metric=metric, size_out="_pool_n",
                              percentile_out="_pool_pct", zscore_out="_pool_z")
    own_pool = (pooled.where(F.col("_centre") == F.col("age_bucket"))
                      .select("entity_id", "year", "_pool_n", "_pool_pct", "_pool_z"))
    out = home.join(own_pool, ["entity_id", "year"], "left")
    keyed = F.col("_home_n").isNotNull()
    widened = keyed & (F.col("_home_n") < min_group)
    return (out
            .withColumn("widened", F.coalesce(widened, F.lit(False)))
            .withColumn("pool_size", F.when(widened, F.col("_pool_n")).otherwise(F.col("_home_n")))
            .withColumn("percentile_co2",
                        F.when(widened, F.col("_pool_pct")).otherwise(F.col("_home_pct")))
            .withColumn("zscore_co2", F.when(widened, F.col("_pool_z")).otherwise(F.col("_home_z")))
            .drop("_home_n", "_home_pct", "_home_z", "_pool_n", "_pool_pct", "_pool_z"))
