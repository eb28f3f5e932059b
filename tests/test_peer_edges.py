"""Edge vectors for bands, ranks and percentiles, ranks in huge groups, and quantiles."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import features, peers, ranking
from fleetlens.operators.quantiles import exact_quantiles, exact_quantiles_of_column
from fleetlens.operators.ranking import with_group_ranks


def test_size_bucket_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50)], "size double")
    got = [r.size_bucket for r in features.with_size_bucket(df).orderBy("size").collect()]
    assert got == [0, 0, 1, 2, 3]


def test_age_bands_close_on_the_right(spark):
    ages = [-1, 0, 3, 4, 7, 8, 12, 13, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = {r.age: r.age_bucket for r in features.with_age_bucket(df).collect()}
    assert [got[a] for a in ages] == [None, 0, 0, 1, 1, 2, 2, 3, 3, None, None]


def test_lag_previous_year_and_trend(spark):
    df = spark.createDataFrame([("e", 2018, 1.0), ("e", 2019, 2.0), ("e", 2021, 8.0)],
                               "entity_id string, year int, co2_per_km double")
    out = features.with_trends(features.with_previous_year(features.with_lag(df)))
    rows = out.orderBy("year").collect()
    assert [r.co2_per_km_lag1 for r in rows] == [None, 1.0, 2.0]
    assert [r.co2_prev_1y for r in rows] == [None, 1.0, None]
    assert rows[0].trend_co2_3y is None
    assert rows[1].trend_co2_3y == pytest.approx(1.0)
    assert rows[2].trend_co2_3y == pytest.approx(3.0)


def test_percentile_zscore_rank_vector(spark):
    # 1, 2, 2, 5 and a null in one group, plus a lone member in another group.
    rows = [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 2.0), ("d", 1, 5.0), ("e", 1, None),
            ("f", 2, 3.0), ("g", None, 4.0)]
    df = spark.createDataFrame(rows, "entity_id string, year int, co2_per_km double")
    scored = peers.with_peer_scores(df, keys=["year"])
    ranked = peers.with_rank(scored, ["year"], "rank")
    got = {r.entity_id: r for r in ranked.collect()}
    assert [got[k].percentile_co2 for k in "abcd"] == [0.25, 0.625, 0.625, 1.0]
    assert [got[k].zscore_co2 for k in "abcd"] == pytest.approx([-1, -1 / 3, -1 / 3, 5 / 3])
    assert [got[k].rank for k in "abcde"] == [1, 2, 2, 4, None]
    assert got["e"].percentile_co2 is None and got["e"].zscore_co2 is None
    assert got["f"].percentile_co2 == 1.0 and got["f"].zscore_co2 is None
    assert got["g"].percentile_co2 is None and got["g"].rank is None


def _window_ranks(df, keys):
    """The same statistics from one window for each group."""
    group = Window.partitionBy(*keys)
    order = group.orderBy(F.col("m").asc_nulls_last())
    present, valued = F.lit(True), F.col("m").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.select("id", *[F.when(present & ok, x).alias(name) for name, ok, x in (
        ("n", F.lit(True), F.count("m").over(group)),
        ("rank", valued, F.rank().over(order).cast("long")),
        ("le", valued, F.count("m").over(order)),
        ("mean", F.lit(True), F.round(F.avg("m").over(group), 6)),
        ("sd", F.lit(True), F.round(F.stddev_pop("m").over(group), 6)))])


def test_huge_group_and_huge_tie_over_many_ranges(spark):
    # Made up: one year and type hold most rows, and half of these share one value.
    df = spark.range(40_000).select("id", F.when(F.col("id") % 50 > 1, 2020).when(
        F.col("id") % 50 == 1, F.col("id") % 9).cast("int").alias("year"), F.when(
        F.col("id") % 7 != 3, F.when(F.col("id") % 11 == 0, "b").otherwise("a")).alias("type"),
        F.when(F.col("id") % 13 != 5, F.when(F.col("id") % 2 == 0, 7.25).otherwise(
            F.pmod(F.xxhash64("id"), F.lit(300)) / 20)).alias("m"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_group_ranks(df, "m", {"_t": ["type", "year"], "_y": ["year"]})
        spread = got.select("_yrank", F.spark_partition_id().alias("p")).where(
            "_yrank is not null").select("p").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 3
    for p, keys in (("_t", ["type", "year"]), ("_y", ["year"])):
        mine = got.select("id", *[F.col(p + c).alias(c) for c in ("n", "rank", "le")],
                          *[F.round(p + c, 6).alias(c) for c in ("mean", "sd")])
        want = _window_ranks(df, keys)
        assert mine.count() == 40_000
        assert mine.exceptAll(want).count() == 0 and want.exceptAll(mine).count() == 0


def test_quantiles_equal_percentile(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("g"),
        F.when(F.col("id") % 17 != 0, F.when(F.col("id") % 3 == 0, 5.0).otherwise(
            F.pmod(F.xxhash64("id"), F.lit(10**6)) / 7e4)).alias("v"))
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.quantiles for r in exact_quantiles(df, "v", qs, ["g"]).collect()}
    want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", qs).alias("p")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12)
    whole = df.agg(F.percentile("v", qs)).first()[0]
    assert exact_quantiles_of_column(df, "v", qs) == pytest.approx(whole, rel=1e-12)
    assert exact_quantiles_of_column(df.where("v is null"), "v", qs) is None


def test_ranks_use_as_many_ranges_as_shuffle_partitions(spark, monkeypatch):
    """Few large ranges could meet in one task."""
    dealt, keep = [], ranking.materialize

    def spy(df):
        dealt.append(df.select("_range").distinct().count())
        return keep(df)

    monkeypatch.setattr(ranking, "materialize", spy)
    df = spark.range(2000).select(F.lit(2020).alias("year"), F.col("id").cast("double").alias("m"))
    got = with_group_ranks(df, "m", {"_y": ["year"]}).select("m", "_yrank").collect()
    assert all(r._yrank == r.m + 1 for r in got) and len(got) == 2000
    assert dealt == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
