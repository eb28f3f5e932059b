"""Peer analytics jobs over the stored panel ``entity_year``.

The flagship job is ``peer_benchmark``: current panel -> sanity filter ->
intensities -> size and age bands -> lag -> clusters -> peer percentile and
z-score -> ranks. The smaller jobs expose each step on the same kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import clustering, features, neighbours, panel, peers
from fleetlens.plans.common import load
from fleetlens.session import materialize

KEY = ["entity_id", "year"]


def _entity_year(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "entity_year")


def _base(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Kept rows with intensities; ``columns`` limits what is read."""
    return panel.analysis_base(_entity_year(spark, root), columns)


MEASURES_ONLY = ["fuel", "co2", "km"]


def _banded(spark: SparkSession, root: str) -> DataFrame:
    base = _base(spark, root)
    return features.with_age_bucket(features.with_size_bucket(base))


# ----------------------------------------------------------- panel clean-up

def dedupe_entity_year(spark: SparkSession, root: str) -> DataFrame:
    """The current panel: one row per vehicle-year, latest version wins."""
    cur = panel.current_panel(_entity_year(spark, root))
    return cur.select(*panel.PANEL_COLUMNS, "updated_at", "n_versions")


def sanity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Current panel rows with positive distance and fuel, as stored."""
    return panel.kept_panel(_entity_year(spark, root)).select(*panel.PANEL_COLUMNS)


def intensity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fuel and CO2 per km of every kept vehicle-year."""
    return _base(spark, root, MEASURES_ONLY).select(*KEY, "fuel_per_km", "co2_per_km")


def size_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartile band of size over the whole kept panel."""
    out = features.with_size_bucket(_base(spark, root, ["size"]))
    return out.select(*KEY, "size", "size_bucket")


def approx_size_bucket(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Quartile band of size from sketch-based edges (rank error < 1/accuracy)."""
    base = _base(spark, root, ["size"])
    edges = features.size_edges(base, approximate=True, accuracy=accuracy)
    return base.select(*KEY, features.bucket_by_edges(F.col("size"), edges).alias("size_bucket"))


def age_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Fixed age band of each kept vehicle-year."""
    return features.with_age_bucket(_base(spark, root, ["age"])).select(*KEY, "age", "age_bucket")


def lag_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Previous kept row's CO2 per km of the same vehicle."""
    return features.with_lag(_base(spark, root, MEASURES_ONLY)).select(*KEY, "co2_per_km_lag1")


def km_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean annual distance of each vehicle over its kept rows."""
    kept = panel.kept_panel(_entity_year(spark, root).select(
        *KEY, "km", "fuel", "updated_at", "created_at"))
    return features.km_per_year(kept).select("entity_id", "km_per_year", "n_years")


# ----------------------------------------------------------------- clusters

def _fitted(base: DataFrame) -> list[dict]:
    return clustering.fit_centres(base, k=6, features=["size", "age"])


def cluster_fit(spark: SparkSession, root: str) -> DataFrame:
    """Six k-means clusters of (size, age), numbered by ascending centre."""
    fitted = _fitted(_base(spark, root))
    rows = [(c["cluster"], float(c["centre"][0]), float(c["centre"][1]), int(c["n_points"]))
            for c in fitted]
    return spark.createDataFrame(
        rows, "cluster int, center_size double, center_age double, n_points bigint")


def cluster_assign(spark: SparkSession, root: str,
                   centres: list[tuple[float, float]] | None = None) -> DataFrame:
    """Nearest given centre for every kept vehicle-year (default centres)."""
    return clustering.assign_clusters(_base(spark, root, ["size", "age"]), centres).select(
        *KEY, "cluster")


def cluster_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Percentile and z-score within (cluster, year) instead of structural peers."""
    base = clustering.assign_clusters(_base(spark, root))
    scored = peers.with_peer_scores(base, keys=["cluster", "year"])
    return scored.select(*KEY, "cluster", "percentile_co2", "zscore_co2")


# -------------------------------------------------------------- peer scores

def peer_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Average-rank percentile of CO2 per km among structural peers."""
    out = peers.with_peer_scores(_banded(spark, root))
    return out.select(*KEY, "percentile_co2")


def peer_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Population z-score of CO2 per km among structural peers."""
    out = peers.with_peer_scores(_banded(spark, root))
    return out.select(*KEY, "zscore_co2")


def rank_in_type(spark: SparkSession, root: str) -> DataFrame:
    """Rank of CO2 per km within (type, year), lowest first."""
    out = peers.with_rank_in_type(_base(spark, root, ["type"]))
    return out.select(*KEY, "rank_in_type")


def rank_global(spark: SparkSession, root: str) -> DataFrame:
    """Rank of CO2 per km within the year, lowest first."""
    out = peers.with_rank_global(_base(spark, root, MEASURES_ONLY))
    return out.select(*KEY, "rank_global")


def peer_group_label(spark: SparkSession, root: str) -> DataFrame:
    """Text label of each row's structural peer group."""
    return _banded(spark, root).select(*KEY, features.peer_group_label().alias("peer_group"))


def peer_fallback(spark: SparkSession, root: str, min_group: int = 5) -> DataFrame:
    """Scores against a widened age pool for rows of small peer groups."""
    out = peers.with_peer_fallback(_banded(spark, root), min_group=min_group)
    return out.select(*KEY, "widened", "pool_size", "percentile_co2", "zscore_co2")


BENCHMARK_COLUMNS = ["entity_id", "year", "operator_id", "type", "size", "age", "fuel",
                     "co2", "km", "fuel_per_km", "co2_per_km", "size_bucket", "age_bucket",
                     "co2_per_km_lag1", "cluster", "percentile_co2", "zscore_co2",
                     "rank_in_type", "rank_global"]


def benchmark_frame(entity_year: DataFrame,
                    centres: list[tuple[float, float]] | None = None) -> DataFrame:
    """All peer analytics columns for every kept vehicle-year."""
    # The kept panel feeds the size edges, the k-means fit and the ranks.
    base = materialize(panel.analysis_base(entity_year))
    if centres is None:
        centres = [c["centre"] for c in _fitted(base)]
    scored = score_frame(features.with_lag(base))
    return clustering.assign_clusters(scored, centres).select(*BENCHMARK_COLUMNS)


def score_frame(base: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Bands, peer scores and ranks of kept rows, or of those of some ``years``
    only: size bands compare all years, peers and ranks stay within one."""
    banded = features.with_age_bucket(features.with_size_bucket(base))
    if years is not None:
        banded = banded.join(years, "year", "left_semi")
    return peers.with_scores_and_ranks(banded)


def peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The whole peer analytics run, one row per kept vehicle-year."""
    return benchmark_frame(_entity_year(spark, root))


def nearest_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest vehicles of the same type and year by (size, age)."""
    base = _base(spark, root).where(F.col("type").isNotNull())
    pts = base.select("type", "year", "entity_id", "size", F.col("age").cast("double").alias("age"))
    out = neighbours.nearest(pts, ["type", "year"], ["size", "age"], "entity_id", k)
    return out.select("entity_id", "year", "peer_rank",
                      F.col("peer_id").alias("peer_entity_id"), "distance")


# ------------------------------------------------------------ time features

def previous_year(spark: SparkSession, root: str) -> DataFrame:
    """CO2 per km of the same vehicle exactly one calendar year earlier."""
    return features.with_previous_year(_base(spark, root, MEASURES_ONLY)).select(
        *KEY, "co2_prev_1y")


def rolling_mean_3y(spark: SparkSession, root: str) -> DataFrame:
    """Three-calendar-year rolling mean of CO2 per km and its point count."""
    out = features.with_rolling_mean(_base(spark, root, MEASURES_ONLY))
    return out.select(*KEY, "rolling_mean_3y", "n_points")


def entity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of CO2 per km on year: last three years and all."""
    base = _base(spark, root, MEASURES_ONLY).where(F.col("co2_per_km").isNotNull())
    return features.with_trends(base).select(*KEY, "trend_co2_3y", "trend_all")


# ---------------------------------------------------------------- anomalies

def self_anomaly(spark: SparkSession, root: str, k: float = 2.0) -> DataFrame:
    """Departure from the vehicle's own three prior years."""
    out = features.with_self_baseline(_base(spark, root, MEASURES_ONLY), k=k)
    return out.select(*KEY, "baseline_mean", "baseline_sd", "self_flag")


def peer_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Extreme percentile within a peer group of at least five."""
    out = peers.with_peer_anomaly(_banded(spark, root))
    return out.select(*KEY, "group_size", "peer_flag")


def anomaly_frame(banded: DataFrame) -> DataFrame:
    """Self, peer and combined flags on banded rows."""
    flagged = peers.with_peer_anomaly(features.with_self_baseline(banded))
    return flagged.withColumn(
        "anomaly_flag",
        F.coalesce(F.col("self_flag"), F.lit(False)) & F.coalesce(F.col("peer_flag"), F.lit(False)))


def combined_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Anomalous against both the vehicle's history and its peers."""
    out = anomaly_frame(_banded(spark, root))
    return out.select(*KEY, "anomaly_flag")


# ------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements over the same tables (registered as views by name) that
# state what the jobs above return; the tests compare both.

KEPT_PANEL_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, year
                                 ORDER BY updated_at DESC, created_at DESC,
                                 operator_id DESC NULLS LAST, type DESC NULLS LAST,
                                 size DESC NULLS LAST, age DESC NULLS LAST,
                                 fuel DESC NULLS LAST, co2 DESC NULLS LAST,
                                 km DESC NULLS LAST, voluntary_a DESC NULLS LAST,
                                 voluntary_b DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY entity_id, year) AS n_versions
    FROM entity_year) WHERE rn = 1),
kept AS (
  SELECT * FROM cur
  WHERE km > 0 AND fuel > 0 AND NOT isnan(km) AND NOT isnan(fuel)),
base AS (
  SELECT entity_id, year,
         CASE WHEN operator_id = 'nan' THEN NULL ELSE operator_id END AS operator_id,
         CASE WHEN type = 'nan' THEN NULL ELSE type END AS type,
         CASE WHEN isnan(size) THEN NULL ELSE size END AS size, age, fuel,
         CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2, km,
         fuel / km AS fuel_per_km,
         (CASE WHEN isnan(co2) THEN NULL ELSE co2 END) / km AS co2_per_km
  FROM kept),
edges AS (
  SELECT quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS q2,
         quantile_cont(size, 0.75) AS q3 FROM base WHERE size IS NOT NULL),
banded AS (
  SELECT base.*,
         CAST(CASE WHEN size IS NULL THEN NULL WHEN size <= q1 THEN 0 WHEN size <= q2 THEN 1
                   WHEN size <= q3 THEN 2 ELSE 3 END AS INTEGER) AS size_bucket,
         CAST(CASE WHEN age > -1 AND age <= 3 THEN 0 WHEN age > 3 AND age <= 7 THEN 1
                   WHEN age > 7 AND age <= 12 THEN 2 WHEN age > 12 AND age <= 100 THEN 3
              END AS INTEGER) AS age_bucket
  FROM base, edges),
peer AS (
  SELECT *,
    CASE WHEN co2_per_km IS NOT NULL AND type IS NOT NULL AND size_bucket IS NOT NULL
              AND age_bucket IS NOT NULL
         THEN (rank() OVER po + count(co2_per_km) OVER po) / 2.0
              / count(co2_per_km) OVER pg END AS percentile_co2,
    CASE WHEN co2_per_km IS NOT NULL AND type IS NOT NULL AND size_bucket IS NOT NULL
              AND age_bucket IS NOT NULL AND stddev_pop(co2_per_km) OVER pg > 0
         THEN (co2_per_km - avg(co2_per_km) OVER pg) / stddev_pop(co2_per_km) OVER pg
    END AS zscore_co2,
    CASE WHEN type IS NOT NULL AND size_bucket IS NOT NULL AND age_bucket IS NOT NULL
         THEN count(co2_per_km) OVER pg END AS group_size
  FROM banded
  WINDOW pg AS (PARTITION BY type, size_bucket, age_bucket, year),
         po AS (PARTITION BY type, size_bucket, age_bucket, year
                ORDER BY co2_per_km ASC NULLS LAST))
"""

SANITY_FILTER_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, operator_id, type, size, age, fuel, co2, km FROM kept
"""

DEDUPE_ENTITY_YEAR_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, operator_id, type, size, age, fuel, co2, km, updated_at, n_versions
FROM cur
"""

INTENSITY_METRICS_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, fuel_per_km, co2_per_km FROM base
"""

SIZE_BUCKET_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, size, size_bucket FROM banded
"""

AGE_BUCKET_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, age, age_bucket FROM banded
"""

LAG_INTENSITY_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year,
       lag(co2_per_km) OVER (PARTITION BY entity_id ORDER BY year) AS co2_per_km_lag1
FROM base
"""

KM_PER_YEAR_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, avg(km) AS km_per_year, count(*) AS n_years FROM kept GROUP BY entity_id
"""

CLUSTER_ASSIGN_SQL = KEPT_PANEL_SQL + """
, pts AS (SELECT entity_id, year, coalesce(size, 0) AS x, coalesce(CAST(age AS DOUBLE), 0) AS y
          FROM base),
centres AS (SELECT * FROM (VALUES (0, 15.0, 3.0), (1, 15.0, 12.0), (2, 28.0, 5.0),
                                  (3, 28.0, 15.0), (4, 40.0, 5.0), (5, 40.0, 15.0)) t(i, cx, cy))
SELECT entity_id, year, CAST(arg_min(i, [sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), i])
                             AS INTEGER) AS cluster
FROM pts, centres GROUP BY entity_id, year
"""

PEER_PERCENTILE_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, percentile_co2 FROM peer
"""

PEER_ZSCORE_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, zscore_co2 FROM peer
"""

RANK_IN_TYPE_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year,
       CASE WHEN type IS NOT NULL AND co2_per_km IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY type, year ORDER BY co2_per_km ASC NULLS LAST)
                      AS INTEGER) END AS rank_in_type
FROM base
"""

RANK_GLOBAL_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year,
       CASE WHEN co2_per_km IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY year ORDER BY co2_per_km ASC NULLS LAST)
                      AS INTEGER) END AS rank_global
FROM base
"""

PEER_GROUP_LABEL_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year,
       type || '|S' || CAST(size_bucket AS VARCHAR) || '|A' || CAST(age_bucket AS VARCHAR)
         AS peer_group
FROM banded
"""

PREVIOUS_YEAR_SQL = KEPT_PANEL_SQL + """
SELECT b.entity_id, b.year, p.co2_per_km AS co2_prev_1y
FROM base b LEFT JOIN base p ON p.entity_id = b.entity_id AND p.year = b.year - 1
"""

ROLLING_MEAN_3Y_SQL = KEPT_PANEL_SQL + """
SELECT b.entity_id, b.year, avg(p.co2_per_km) AS rolling_mean_3y,
       CAST(count(p.co2_per_km) AS INTEGER) AS n_points
FROM base b JOIN base p ON p.entity_id = b.entity_id AND p.year BETWEEN b.year - 2 AND b.year
GROUP BY b.entity_id, b.year
"""

ENTITY_TREND_SQL = KEPT_PANEL_SQL + """
, pts AS (SELECT entity_id, year, co2_per_km FROM base WHERE co2_per_km IS NOT NULL)
SELECT b.entity_id, b.year,
       CASE WHEN count(*) FILTER (WHERE p.year BETWEEN b.year - 2 AND b.year) >= 2
            THEN regr_slope(p.co2_per_km, CAST(p.year AS DOUBLE))
                   FILTER (WHERE p.year BETWEEN b.year - 2 AND b.year) END AS trend_co2_3y,
       CASE WHEN count(*) >= 2
            THEN regr_slope(p.co2_per_km, CAST(p.year AS DOUBLE)) END AS trend_all
FROM pts b JOIN pts p ON p.entity_id = b.entity_id
GROUP BY b.entity_id, b.year
"""

SELF_ANOMALY_SQL = KEPT_PANEL_SQL + """
, bl AS (
  SELECT b.entity_id, b.year, b.co2_per_km AS m, avg(p.co2_per_km) AS baseline_mean,
         stddev_samp(p.co2_per_km) AS baseline_sd, count(p.co2_per_km) AS n
  FROM base b LEFT JOIN base p
    ON p.entity_id = b.entity_id AND p.year BETWEEN b.year - 3 AND b.year - 1
  GROUP BY b.entity_id, b.year, b.co2_per_km)
SELECT entity_id, year, baseline_mean, baseline_sd,
       CASE WHEN m IS NOT NULL AND n >= 2 THEN abs(m - baseline_mean) > 2 * baseline_sd END
         AS self_flag
FROM bl
"""

PEER_ANOMALY_SQL = KEPT_PANEL_SQL + """
SELECT entity_id, year, group_size,
       CASE WHEN percentile_co2 IS NOT NULL AND group_size >= 5
            THEN percentile_co2 < 0.05 OR percentile_co2 > 0.95 END AS peer_flag
FROM peer
"""

NEAREST_PEERS_SQL = KEPT_PANEL_SQL + """
, pts AS (SELECT entity_id, year, type, size, CAST(age AS DOUBLE) AS age FROM base
          WHERE type IS NOT NULL AND size IS NOT NULL AND age IS NOT NULL),
pairs AS (
  SELECT a.entity_id, a.year, b.entity_id AS peer_entity_id,
         sqrt((a.size - b.size) * (a.size - b.size) + (a.age - b.age) * (a.age - b.age))
           AS distance
  FROM pts a JOIN pts b ON a.type = b.type AND a.year = b.year AND a.entity_id <> b.entity_id)
SELECT entity_id, year, CAST(peer_rank AS INTEGER) AS peer_rank, peer_entity_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, year
                                   ORDER BY distance, peer_entity_id) AS peer_rank FROM pairs)
WHERE peer_rank <= 5
"""

PEER_FALLBACK_SQL = KEPT_PANEL_SQL + """
, small AS (SELECT * FROM peer WHERE group_size < 5),
pool AS (
  SELECT s.entity_id, s.year, s.co2_per_km AS m,
         count(p.co2_per_km) AS n,
         1 + count(*) FILTER (WHERE p.co2_per_km < s.co2_per_km) AS rnk,
         count(*) FILTER (WHERE p.co2_per_km <= s.co2_per_km) AS le,
         avg(p.co2_per_km) AS mean, stddev_pop(p.co2_per_km) AS sd
  FROM small s JOIN banded p
    ON p.type = s.type AND p.size_bucket = s.size_bucket AND p.year = s.year
   AND abs(p.age_bucket - s.age_bucket) <= 1
  GROUP BY s.entity_id, s.year, s.co2_per_km)
SELECT b.entity_id, b.year, coalesce(b.group_size < 5, false) AS widened,
       CASE WHEN b.group_size < 5 THEN pool.n ELSE b.group_size END AS pool_size,
       CASE WHEN b.group_size < 5 THEN
              CASE WHEN pool.m IS NOT NULL THEN (pool.rnk + pool.le) / 2.0 / pool.n END
            ELSE b.percentile_co2 END AS percentile_co2,
       CASE WHEN b.group_size < 5 THEN
              CASE WHEN pool.m IS NOT NULL AND pool.sd > 0 THEN (pool.m - pool.mean) / pool.sd END
            ELSE b.zscore_co2 END AS zscore_co2
FROM peer b LEFT JOIN pool USING (entity_id, year)
"""

CLUSTER_BENCHMARK_SQL = KEPT_PANEL_SQL + """
, pts AS (SELECT entity_id, year, co2_per_km, coalesce(size, 0) AS x,
                 coalesce(CAST(age AS DOUBLE), 0) AS y FROM base),
centres AS (SELECT * FROM (VALUES (0, 15.0, 3.0), (1, 15.0, 12.0), (2, 28.0, 5.0),
                                  (3, 28.0, 15.0), (4, 40.0, 5.0), (5, 40.0, 15.0)) t(i, cx, cy)),
c AS (SELECT entity_id, year, any_value(co2_per_km) AS m,
             CAST(arg_min(i, [sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), i]) AS INTEGER)
               AS cluster
      FROM pts, centres GROUP BY entity_id, year)
SELECT entity_id, year, cluster,
       CASE WHEN m IS NOT NULL THEN (rank() OVER o + count(m) OVER o) / 2.0 / count(m) OVER g END
         AS percentile_co2,
       CASE WHEN m IS NOT NULL AND stddev_pop(m) OVER g > 0
            THEN (m - avg(m) OVER g) / stddev_pop(m) OVER g END AS zscore_co2
FROM c
WINDOW g AS (PARTITION BY cluster, year),
       o AS (PARTITION BY cluster, year ORDER BY m ASC NULLS LAST)
"""
