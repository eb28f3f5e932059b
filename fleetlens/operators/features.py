"""Per-row features: size and age bands, and per-vehicle time features.

Time features look along one vehicle's history, ordered by year. The window
is partitioned by ``entity_id``; after de-duplication a vehicle has at most
one row per year, so no partition can grow beyond the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.quantiles import exact_quantiles_of_column

QUARTILES = [0.25, 0.5, 0.75]


# ---------------------------------------------------------------- size bands

def size_edges(df: DataFrame, column: str = "size", approximate: bool = False,
               accuracy: int = 10_000) -> list[float] | None:
    """Quartile edges of the non-null values of ``column``.

    Exact edges interpolate linearly between order statistics; they are found
    by sketch-guided selection (``operators.quantiles``), so no task holds
    the whole column. ``approximate`` stops at the sketch (rank error below
    ``1/accuracy``). Three scalars reach the driver.
    """
    col = F.col(column)
    if not approximate:
        return exact_quantiles_of_column(df, column, QUARTILES)
    edges = (df.where(col.isNotNull())
             .agg(F.percentile_approx(col, QUARTILES, accuracy).alias("edges")).first()["edges"])
    return list(edges) if edges else None


def bucket_by_edges(value: Column, edges: list[float] | None) -> Column:
    """0 when value <= q1, 1 when <= q2, 2 when <= q3, else 3; null for null."""
    if not edges:
        return F.lit(None).cast("int")
    q1, q2, q3 = edges
    return (F.when(value.isNull(), F.lit(None))
            .when(value <= q1, 0).when(value <= q2, 1).when(value <= q3, 2)
            .otherwise(3)).cast("int")


def with_size_bucket(df: DataFrame, column: str = "size", out: str = "size_bucket",
                     approximate: bool = False, edges: list[float] | None = None) -> DataFrame:
    """Quartile band 0-3 of ``column`` over all rows of ``df`` together."""
    if edges is None:
        edges = size_edges(df, column, approximate=approximate)
    return df.withColumn(out, bucket_by_edges(F.col(column), edges))


# ----------------------------------------------------------------- age bands

# Fixed age bands, closed on the right: (-1, 3], (3, 7], (7, 12], (12, 100].
AGE_BAND_EDGES = [-1, 3, 7, 12, 100]


def age_band(age: Column) -> Column:
    expr = None
    for i in range(len(AGE_BAND_EDGES) - 1):
        cond = (age > AGE_BAND_EDGES[i]) & (age <= AGE_BAND_EDGES[i + 1])
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.cast("int")


def with_age_bucket(df: DataFrame, column: str = "age", out: str = "age_bucket") -> DataFrame:
    return df.withColumn(out, age_band(F.col(column)))


# ----------------------------------------------------------- time features

def entity_window(entity: str = "entity_id", time: str = "year") -> Window:
    return Window.partitionBy(entity).orderBy(time)


def with_lag(df: DataFrame, metric: str = "co2_per_km", out: str = "co2_per_km_lag1") -> DataFrame:
    """Previous row's value of the vehicle, whatever its year (crosses gaps)."""
    return df.withColumn(out, F.lag(metric).over(entity_window()))


def with_previous_year(df: DataFrame, metric: str = "co2_per_km",
                       out: str = "co2_prev_1y") -> DataFrame:
    """Value exactly one calendar year earlier, null across a gap."""
    frame = entity_window().rangeBetween(-1, -1)
    return df.withColumn(out, F.max(metric).over(frame))


def with_rolling_mean(df: DataFrame, metric: str = "co2_per_km", years: int = 3,
                      out: str = "rolling_mean_3y", count_out: str = "n_points") -> DataFrame:
    """Mean of non-null values over calendar years ``year-years+1 .. year``."""
    frame = entity_window().rangeBetween(-(years - 1), 0)
    return (df.withColumn(out, F.avg(metric).over(frame))
              .withColumn(count_out, F.count(metric).over(frame).cast("int")))


def with_trends(df: DataFrame, metric: str = "co2_per_km", years: int = 3,
                out_window: str = "trend_co2_3y", out_all: str | None = "trend_all") -> DataFrame:
    """Least-squares slope of ``metric`` on year: over the last ``years``
    calendar years and over the whole history. Null with fewer than 2 points."""
    frame = entity_window().rangeBetween(-(years - 1), 0)
    year = F.col("year").cast("double")
    out = df.withColumn(out_window, F.regr_slope(F.col(metric), year).over(frame))
    if out_all:
        out = out.withColumn(out_all, F.regr_slope(F.col(metric), year).over(
            Window.partitionBy("entity_id")))
    return out


def with_self_baseline(df: DataFrame, metric: str = "co2_per_km", years: int = 3,
                       k: float = 2.0) -> DataFrame:
    """Own baseline over the ``years`` calendar years before this one.

    ``self_flag`` is ``|m - baseline_mean| > k * baseline_sd`` with the sample
    standard deviation; null when m is null or the baseline has < 2 points.
    The current year is excluded so that a spike cannot hide in its own
    baseline.
    """
    frame = entity_window().rangeBetween(-years, -1)
    m = F.col(metric)
    out = (df.withColumn("baseline_mean", F.avg(m).over(frame))
             .withColumn("baseline_sd", F.stddev_samp(m).over(frame))
             .withColumn("_baseline_n", F.count(m).over(frame)))
    flag = F.when(m.isNotNull() & (F.col("_baseline_n") >= 2),
                  F.abs(m - F.col("baseline_mean")) > F.lit(k) * F.col("baseline_sd"))
    return out.withColumn("self_flag", flag).drop("_baseline_n")


# ------------------------------------------------------------- usage measure

def km_per_year(df: DataFrame) -> DataFrame:
    """Mean annual distance per vehicle and its number of rows."""
    return df.groupBy("entity_id").agg(F.avg("km").alias("km_per_year"),
                                       F.count(F.lit(1)).alias("n_years"))


# ------------------------------------------------------------ peer labels

def peer_group_label(type_col: str = "type", size_col: str = "size_bucket",
                     age_col: str = "age_bucket") -> Column:
    """'type|S<size band>|A<age band>'; null when a part is null."""
    return F.concat(F.col(type_col), F.lit("|S"), F.col(size_col).cast("string"),
                    F.lit("|A"), F.col(age_col).cast("string"))
