"""Forecasts: per-vehicle linear trends, a pooled regression, a boosted-tree
model, limit crossings, residuals and usage clusters.

Least squares is solved Spark-side: per-vehicle fits are grouped regression
aggregates (``regr_*``), and the pooled model takes a few sums per vehicle type.
Only these reach the driver, where the normal equations are solved.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.stats import t_quantile
from fleetlens.operators import clustering, features, panel
from fleetlens.operators.order import join_groups
from fleetlens.operators.peers import PEER_KEYS
from fleetlens.plans.benchmark import KEPT_PANEL_SQL
from fleetlens.plans.common import load
from fleetlens.session import materialize

HORIZONS = [3, 5, 10]
KEY = ["entity_id", "year"]


def _base(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with intensities. Model jobs read them several times (fits,
    scalars for the driver, projections), so they are computed once."""
    return materialize(panel.analysis_base(load(spark, root, "entity_year")))


def _t_lookup(dfs: list[int], p: float = 0.975) -> Column:
    """A literal map from degrees of freedom to the t quantile."""
    pairs = []
    for d in sorted(set(int(x) for x in dfs if x and x > 0)):
        pairs += [F.lit(d), F.lit(t_quantile(p, d))]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,double>")


# --------------------------------------------------------- per-vehicle trend

def entity_fits(base: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares line m = a + b*year per vehicle with >= ``min_points``."""
    m, x = F.col("co2_per_km"), F.col("year").cast("double")
    pts = base.where(m.isNotNull())
    return (pts.groupBy("entity_id")
            .agg(F.count(m).alias("n_points"), F.regr_slope(m, x).alias("b"),
                 F.regr_intercept(m, x).alias("a"), F.regr_avgx(m, x).alias("x_mean"),
                 F.regr_sxx(m, x).alias("sxx"), F.regr_syy(m, x).alias("syy"),
                 F.regr_sxy(m, x).alias("sxy"), F.max("year").alias("last_year"))
            .where(F.col("n_points") >= min_points))


def projections(fits: DataFrame, horizons: list[int] | None = None,
                level: float = 0.95) -> DataFrame:
    """Point and prediction interval at ``last_year + h`` for each horizon."""
    horizons = horizons or HORIZONS
    max_n = fits.agg(F.max("n_points")).first()[0] or 0
    tmap = _t_lookup(list(range(1, max_n - 1)), 0.5 + level / 2.0)
    n = F.col("n_points").cast("double")
    rss = F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    s = F.sqrt(rss / (n - 2))
    target = F.col("last_year") + F.col("horizon")
    point = F.col("a") + F.col("b") * target
    half = (F.element_at(tmap, F.col("n_points") - 2) * s
            * F.sqrt(1 + 1 / n + F.pow(target - F.col("x_mean"), 2) / F.col("sxx")))
    return (fits.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))
            .select("entity_id", "horizon", target.cast("int").alias("target_year"),
                    point.alias("point"), (point - half).alias("lower"),
                    (point + half).alias("upper"), F.col("n_points").cast("int")))


def trend_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's own linear trend projected 3, 5 and 10 years ahead."""
    return projections(entity_fits(_base(spark, root)))


def latest_rows(df: DataFrame) -> DataFrame:
    """Each vehicle's row of its latest year."""
    latest = df.groupBy("entity_id").agg(F.max("year").alias("year"))
    return df.join(latest, KEY, "left_semi")


def crossings(fits: DataFrame, types: DataFrame, limits: DataFrame,
              horizon: int = 10) -> DataFrame:
    """First year within ``horizon`` years after the last one whose trend value
    exceeds the type's limit. ``limits`` has a fixed, small size (a row per
    type and year of regulation), so it is broadcast."""
    lim = limits.dropDuplicates(["type", "year"])
    years = (fits.join(types, "entity_id")
             .withColumn("year", F.explode(F.sequence(F.col("last_year") + 1,
                                                      F.col("last_year") + horizon)))
             .withColumn("forecast", F.col("a") + F.col("b") * F.col("year")))
    over = (years.join(F.broadcast(lim), ["type", "year"])
            .where(F.col("forecast") > F.col("limit_co2_per_km")))
    first = over.groupBy("entity_id", "type").agg(
        F.min(F.struct("year", "forecast", "limit_co2_per_km")).alias("f"))
    return first.select("entity_id", "type", F.col("f.year").cast("int").alias("first_year"),
                        F.col("f.forecast").alias("forecast"),
                        F.col("f.limit_co2_per_km").alias("limit_co2_per_km"))


def threshold_crossing(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles whose trend crosses their type's CO2-per-km limit, and when."""
    base = _base(spark, root)
    types = (latest_rows(base).where(F.col("type").isNotNull())
             .select("entity_id", "type"))
    return crossings(entity_fits(base), types, load(spark, root, "co2_limits"))


# ---------------------------------------------------------- pooled model

NUMBERS = ["age", "size", "year"]


@dataclass
class PooledModel:
    """Ordinary least squares of ``co2_per_km`` on age, size, year and type.

    Every type has its own constant, and the slopes are shared. ``lines`` holds a
    row per type: the constant and slopes, and the matrix that gives the leverage of
    a new point. Numbers are centred on their training ``means``, which keeps the
    normal equations well conditioned and leaves the fitted values unchanged.
    """

    means: list[float]
    lines: list[tuple]
    n: int
    rss: float = 0.0

    @property
    def rmse(self) -> float | None:
        return math.sqrt(self.rss / self.n) if self.n else None

    @property
    def half_width(self) -> float | None:
        """Of the 95 % interval, before the leverage; null without spare rows."""
        spare = self.n - len(self.lines) - len(NUMBERS)
        return t_quantile(0.975, spare) * math.sqrt(self.rss / spare) if spare > 0 else None

    def applied(self, df: DataFrame, year: str = "year") -> DataFrame:
        """``df`` with ``fitted`` and ``leverage``, null where an input is null or the
        type was not trained on."""
        size = len(NUMBERS) + 1
        slopes = [f"_b{i}" for i in range(size)]
        matrix = [f"_q{i}{j}" for i in range(size) for j in range(size)]
        lines = df.sparkSession.createDataFrame(
            self.lines, "type string, " + ", ".join(f"{c} double" for c in slopes + matrix))
        point = [F.lit(1.0)] + [F.col(c).cast("double") - m for c, m in zip(
            ["age", "size", year], self.means, strict=True)]
        fitted = sum(F.col(b) * x for b, x in zip(slopes, point, strict=True))
        leverage = sum(F.col(f"_q{i}{j}") * point[i] * point[j]
                       for i in range(size) for j in range(size))
        # One row per vehicle type.
        return df.join(F.broadcast(lines), "type", "left").withColumn("fitted", fitted).withColumn(
            "leverage", leverage).drop(*slopes, *matrix)


def training_rows(base: DataFrame) -> DataFrame:
    return base.where(F.col("co2_per_km").isNotNull() & F.col("age").isNotNull()
                      & F.col("size").isNotNull() & F.col("type").isNotNull())


def fit_pooled(train: DataFrame) -> PooledModel:
    """Fit the pooled regression. Each type contributes fifteen sums, from which the
    normal equations of all types are put together."""
    means = [x or 0.0 for x in train.agg(*[F.avg(c) for c in NUMBERS]).first()]
    terms = [F.lit(1.0)] + [F.col(c).cast("double") - m for c, m in zip(NUMBERS, means, strict=True)]
    terms.append(F.col("co2_per_km"))
    pairs = list(itertools.combinations_with_replacement(range(len(terms)), 2))
    sums = train.groupBy("type").agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}{j}")
                                       for i, j in pairs]).orderBy("type").collect()
    # A constant for each type, then the shared slopes.
    types, shared = len(sums), len(NUMBERS)
    xtx, xty, n = np.zeros((types + shared,) * 2), np.zeros(types + shared), 0
    for t, row in enumerate(sums):
        place = [t, *range(types, types + shared)]
        for i, j in pairs:
            if j <= shared:
                xtx[place[i], place[j]] += row[f"s{i}{j}"]
                if i != j:
                    xtx[place[j], place[i]] += row[f"s{i}{j}"]
            elif i <= shared:
                xty[place[i]] += row[f"s{i}{j}"]
        n += int(row["s00"])
    inverse = np.linalg.pinv(xtx) if types else xtx
    beta, lines = inverse @ xty, []
    for t, row in enumerate(sums):
        place = [t, *range(types, types + shared)]
        lines.append((row["type"], *beta[place].tolist(),
                      *inverse[np.ix_(place, place)].ravel().tolist()))
    model = PooledModel(means, lines, n)
    error = F.col("co2_per_km") - F.col("fitted")
    model.rss = model.applied(train).agg(F.sum(error * error)).first()[0] or 0.0
    return model


def advanced_rows(train: DataFrame, horizons: list[int] | None = None) -> DataFrame:
    """Each vehicle's latest training row moved ``h`` years ahead (age and
    year both advance; type and size stay)."""
    horizons = horizons or HORIZONS
    return (latest_rows(train)
            .withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))
            .withColumn("age", F.col("age") + F.col("horizon"))
            .withColumn("target_year", (F.col("year") + F.col("horizon")).cast("int")))


def pooled_forecast_frame(base: DataFrame, horizons: list[int] | None = None) -> DataFrame:
    """``entity_id, type, horizon, target_year`` with the forecast and its interval."""
    train = training_rows(base)
    model = fit_pooled(train)
    ahead = model.applied(advanced_rows(train, horizons), "target_year")
    half = F.lit(model.half_width).cast("double") * F.sqrt(1 + F.col("leverage"))
    return ahead.select("entity_id", "type", "horizon", "target_year",
                        F.col("fitted").alias("point"), (F.col("fitted") - half).alias("lower"),
                        (F.col("fitted") + half).alias("upper"))


def pooled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Pooled regression forecast with a 95% prediction interval."""
    return pooled_forecast_frame(_base(spark, root)).drop("type")


def _boost_features(df: DataFrame, year_col: str = "year") -> DataFrame:
    return (df.withColumn("age_d", F.col("age").cast("double"))
              .withColumn("year_d", F.col(year_col).cast("double")))


def fit_boosted(train: DataFrame, max_iter: int = 40, max_depth: int = 5, seed: int = 42):
    """Gradient-boosted trees on age, size, year and type (categorical, which takes a
    bin for each type and one for types not seen)."""
    n_types = train.select("type").distinct().count()
    indexer = StringIndexer(inputCol="type", outputCol="type_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["age_d", "size", "year_d", "type_idx"],
                                outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="co2_per_km", maxIter=max_iter,
                       maxDepth=max_depth, seed=seed, maxBins=max(64, n_types + 1))
    return Pipeline(stages=[indexer, assembler, gbt]).fit(_boost_features(train))


def boosted_forecast(spark: SparkSession, root: str, max_iter: int = 40,
                     max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Gradient-boosted trees on the pooled model's features (type categorical).

    Points are clipped to the range of the training targets, which a tree
    ensemble is meant to respect anyway.
    """
    base = _base(spark, root)
    train = training_rows(base).select("entity_id", "year", "age", "size", "type", "co2_per_km")
    lo_hi = train.agg(F.min("co2_per_km"), F.max("co2_per_km")).first()
    model = fit_boosted(train, max_iter, max_depth, seed)
    ahead = _boost_features(advanced_rows(train), "target_year")
    pred = model.transform(ahead)
    point = F.least(F.greatest(F.col("prediction"), F.lit(lo_hi[0])), F.lit(lo_hi[1]))
    return pred.select("entity_id", "horizon", "target_year", point.alias("point"))


# ------------------------------------------------------------- residuals

def efficiency_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Ratio to the peer-group mean and residual of the pooled model divided
    by its training RMSE."""
    base = _base(spark, root)
    banded = features.with_age_bucket(features.with_size_bucket(base))
    model = fit_pooled(training_rows(banded))
    means = banded.groupBy(*PEER_KEYS).agg(F.avg("co2_per_km").alias("_mean"),
                                           F.count("*").alias("_n"))
    met = model.applied(join_groups(banded, means, PEER_KEYS, "_n"))
    return met.select(
        *KEY, F.try_divide(F.col("co2_per_km"), F.col("_mean")).alias("efficiency_ratio"),
        F.try_divide(F.col("co2_per_km") - F.col("fitted"),
                     F.lit(model.rmse).cast("double")).alias("residual_z"))


# ------------------------------------------------------- outlook and backtest

def operator_outlook_frame(base: DataFrame, limits: DataFrame,
                           horizons: list[int] | None = None) -> DataFrame:
    """Each operator's fleet of the latest year, with every vehicle on its own trend.

    One row per operator and horizon: the vehicles with a trend, their mean forecast
    weighted by annual distance, and how many are over their type's limit. ``limits``
    has a row per type and year of regulation, so it is broadcast.
    """
    latest = base.agg(F.max("year")).first()[0]
    fleet = base.where((F.col("year") == latest) & F.col("operator_id").isNotNull()).select(
        "entity_id", "operator_id", "type")
    lines = entity_fits(base).select("entity_id", "a", "b")
    usage = features.km_per_year(base).select("entity_id", "km_per_year")
    ahead = fleet.join(lines, "entity_id").join(usage, "entity_id").withColumn(
        "horizon", F.explode(F.array(*map(F.lit, horizons or HORIZONS)))).withColumn(
        "target_year", (F.lit(latest) + F.col("horizon")).cast("int")).withColumn(
        "forecast", F.col("a") + F.col("b") * F.col("target_year"))
    lim = limits.dropDuplicates(["type", "year"]).withColumnRenamed("year", "target_year")
    return ahead.join(F.broadcast(lim), ["type", "target_year"], "left").groupBy(
        "operator_id", "horizon", "target_year").agg(
        F.count("*").alias("n_vehicles"),
        F.try_divide(F.sum(F.col("forecast") * F.col("km_per_year")), F.sum("km_per_year"))
        .alias("projected_co2_per_km"),
        F.count_if(F.col("forecast") > F.col("limit_co2_per_km")).alias("n_over_limit"))


def operator_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Operators' current fleets 3, 5 and 10 years ahead, against their limits."""
    return operator_outlook_frame(_base(spark, root), load(spark, root, "co2_limits"))


def forecast_backtest_frame(base: DataFrame, horizon: int = 3) -> DataFrame:
    """How well both forecasts would have predicted years that are known by now.

    Both models see only the years up to ``horizon`` before the latest one, and are
    judged on the same vehicles and years. One row per model and vehicle type.
    """
    known = base.where("co2_per_km is not null")
    latest = known.agg(F.max("year")).first()[0]
    past = base.where(F.col("year") <= F.lit(latest) - horizon)
    pair = ["entity_id", "target_year"]
    interval = F.struct("point", "lower", "upper")
    own = projections(entity_fits(past), [horizon]).select(*pair, interval.alias("own_trend"))
    pooled = pooled_forecast_frame(past, [horizon]).select(*pair, "type", interval.alias("pooled"))
    actual = known.select("entity_id", F.col("year").alias("target_year"),
                          F.col("co2_per_km").alias("actual"))
    judged = own.join(pooled, pair).join(actual, pair).select("type", "actual", F.explode(
        F.create_map(F.lit("own_trend"), "own_trend", F.lit("pooled"), "pooled")).alias("model", "f"))
    error = F.col("f.point") - F.col("actual")
    inside = (F.col("f.lower") <= F.col("actual")) & (F.col("actual") <= F.col("f.upper"))
    return judged.groupBy("model", "type").agg(
        F.count("*").alias("n_forecasts"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.coalesce(inside, F.lit(False)).cast("double")).alias("coverage"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the own-trend and the pooled forecast three years ahead, by type."""
    return forecast_backtest_frame(_base(spark, root))


# ---------------------------------------------------------- usage clusters

def usage_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 42) -> DataFrame:
    """K-means on standardised size, age and the vehicle's mean annual km."""
    base = _base(spark, root)
    usage = features.km_per_year(base).select("entity_id", "km_per_year")
    pts = (base.where(F.col("size").isNotNull() & F.col("age").isNotNull())
           .join(usage, "entity_id")
           .withColumn("age", F.col("age").cast("double")))
    cols = ["size", "age", "km_per_year"]
    std = clustering.standardize(pts, cols)
    std_cols = [c + "_std" for c in cols]
    fitted = clustering.fit_centres(std, k=k, features=std_cols, seed=seed)
    centres = [c["centre"] for c in fitted]
    return clustering.assign_clusters(std, centres, std_cols).select(*KEY, "cluster")


# ------------------------------------------------------- SQL statements (DuckDB)

THRESHOLD_CROSSING_SQL = KEPT_PANEL_SQL + """
, pts AS (SELECT entity_id, year, co2_per_km FROM base WHERE co2_per_km IS NOT NULL),
fits AS (SELECT entity_id, regr_slope(co2_per_km, CAST(year AS DOUBLE)) AS b,
                regr_intercept(co2_per_km, CAST(year AS DOUBLE)) AS a, max(year) AS last_year
         FROM pts GROUP BY entity_id HAVING count(*) >= 3),
latest AS (SELECT entity_id, type FROM (
             SELECT entity_id, type, row_number() OVER (PARTITION BY entity_id
                                                        ORDER BY year DESC) AS rn FROM base)
           WHERE rn = 1 AND type IS NOT NULL),
lim AS (SELECT DISTINCT type, year, limit_co2_per_km FROM co2_limits),
yrs AS (SELECT f.entity_id, l.type, f.a, f.b, f.last_year + h AS year
        FROM fits f JOIN latest l USING (entity_id), range(1, 11) t(h)),
over AS (SELECT y.entity_id, y.type, y.year, y.a + y.b * y.year AS forecast,
                m.limit_co2_per_km
         FROM yrs y JOIN lim m USING (type, year)
         WHERE y.a + y.b * y.year > m.limit_co2_per_km)
SELECT entity_id, type, CAST(min(year) AS INTEGER) AS first_year,
       arg_min(forecast, year) AS forecast, arg_min(limit_co2_per_km, year) AS limit_co2_per_km
FROM over GROUP BY entity_id, type
"""
