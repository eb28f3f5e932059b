"""Operator rollups, fleet composition, comparisons and leaderboards.

Every rollup aggregates first (map-side partial aggregation) and only then
joins or windows over the aggregated rows, whose size follows the number of
operators and years rather than the number of vehicle-years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import features, neighbours, panel, peers
from fleetlens.plans.benchmark import KEPT_PANEL_SQL
from fleetlens.plans.common import load
from fleetlens.session import materialize
from fleetlens.sources.tables import replace_table

OP_YEAR = ["operator_id", "year"]


def _base(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with intensities. Rollups read them in several branches
    (group sizes, stability, boards, comparisons), so they are computed once."""
    return materialize(panel.analysis_base(load(spark, root, "entity_year")))


def _with_operator(df: DataFrame) -> DataFrame:
    return df.where(F.col("operator_id").isNotNull())


# ------------------------------------------------------------ operator year

def type_composition(df: DataFrame, keys: list[str], column: str = "type",
                     out: str = "composition_vector") -> DataFrame:
    """Map from each value of ``column`` to its share of the group's rows that
    have a value. Counts are aggregated first; the per-group map then holds
    one entry per distinct value."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    shares = counts.withColumn("_share", F.col("_n") / total)
    return shares.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(column).cast("string"),
                                                   F.col("_share")))).alias(out))


def operator_year_frame(base: DataFrame) -> DataFrame:
    """Fleet size, mean intensity, usage-weighted intensity and composition
    per (operator, year) over kept current rows with a known operator."""
    rows = _with_operator(base)
    both = F.col("co2").isNotNull() & F.col("km").isNotNull()
    agg = rows.groupBy(*OP_YEAR).agg(
        # (entity_id, year) is unique in the current panel, so this counts vehicles.
        F.count(F.lit(1)).alias("fleet_size"),
        F.avg("co2_per_km").alias("avg_co2_per_km"),
        F.try_divide(F.sum(F.when(both, F.col("co2"))),
                     F.sum(F.when(both, F.col("km")))).alias("weighted_efficiency"))
    comp = type_composition(rows, OP_YEAR)
    empty = F.create_map().cast("map<string,double>")
    return (agg.join(comp, OP_YEAR, "left")
               .select(*OP_YEAR, "fleet_size", "avg_co2_per_km", "weighted_efficiency",
                       F.coalesce("composition_vector", empty).alias("composition_vector")))


def operator_year(spark: SparkSession, root: str, table: str = "operator_year") -> DataFrame:
    """Operator-year rollup: replaces the rows of ``table`` and returns it."""
    return replace_table(operator_year_frame(_base(spark, root)), table)


def fleet_composition_frame(banded: DataFrame) -> DataFrame:
    """Share of each operator-year's rows by type and by size band."""
    rows = _with_operator(banded)
    dims = F.explode(F.array(
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value")),
        F.struct(F.lit("size_bucket").alias("dimension"),
                 F.col("size_bucket").cast("string").alias("value"))))
    long = rows.select(*OP_YEAR, dims.alias("d")).select(*OP_YEAR, "d.dimension", "d.value")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy(*OP_YEAR, "dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(*OP_YEAR, "dimension"))
    return counts.withColumn("share", F.col("n") / total)


def fleet_composition(spark: SparkSession, root: str) -> DataFrame:
    banded = features.with_size_bucket(_base(spark, root))
    return fleet_composition_frame(banded).select(*OP_YEAR, "dimension", "value", "n", "share")


# ------------------------------------------------------------ comparisons

def operator_vs_fleet_frame(scored: DataFrame) -> DataFrame:
    """Operator figures against the whole fleet of the year.

    ``efficiency_vs_fleet`` is the operator's Sum(co2)/Sum(km) over rows with
    CO2, divided by the same ratio over all rows of the year; the yearly
    fleet figure is a per-year aggregate joined back.
    """
    with_co2 = F.col("co2").isNotNull()
    co2 = F.when(with_co2, F.col("co2"))
    km = F.when(with_co2, F.col("km"))
    fleet = scored.groupBy("year").agg(
        F.try_divide(F.sum(co2), F.sum(km)).alias("_fleet"))
    ops = _with_operator(scored).groupBy(*OP_YEAR).agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.avg("percentile_co2").alias("mean_percentile"),
        F.try_divide(F.sum(co2), F.sum(km)).alias("_own"))
    return (ops.join(fleet, "year", "left")
               .select(*OP_YEAR, "n_vehicles", "mean_percentile",
                       F.try_divide(F.col("_own"), F.col("_fleet")).alias("efficiency_vs_fleet")))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    banded = features.with_age_bucket(features.with_size_bucket(_base(spark, root)))
    return peers.with_peer_scores(banded)


def operator_vs_fleet(spark: SparkSession, root: str) -> DataFrame:
    return operator_vs_fleet_frame(_scored(spark, root))


# ------------------------------------------------------------ leaderboards

def _board(rows: DataFrame, keys: list[str], value: str, tie: str, n: int) -> DataFrame:
    """Top (lowest) and bottom (highest) ``n`` per group, ties by ``tie``.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per group
    in each task before the shuffle, so a large group is never moved whole.
    """
    sides = []
    for side, order in (("top", F.col(value).asc()), ("bottom", F.col(value).desc())):
        w = Window.partitionBy(*keys).orderBy(order, F.col(tie).asc())
        ranked = rows.withColumn("position", F.row_number().over(w))
        sides.append(ranked.where(F.col("position") <= n).withColumn("side", F.lit(side)))
    return sides[0].unionByName(sides[1])


def entity_leaderboard_frame(base: DataFrame, n: int = 10, min_rows: int = 5,
                             max_cv: float = 0.5) -> DataFrame:
    """Top and bottom vehicles per (type, year) among stable vehicles."""
    rows = base.where(F.col("co2_per_km").isNotNull() & F.col("type").isNotNull())
    sizes = rows.groupBy("type", "year").agg(F.count(F.lit(1)).alias("_rows"))
    stable = (rows.groupBy("entity_id")
              .agg(F.try_divide(F.stddev_pop("co2_per_km"), F.avg("co2_per_km")).alias("_cv"))
              .where(F.col("_cv") <= max_cv).select("entity_id"))
    eligible = (rows.join(sizes.where(F.col("_rows") >= min_rows), ["type", "year"], "left_semi")
                    .join(stable, "entity_id", "left_semi"))
    board = _board(eligible, ["type", "year"], "co2_per_km", "entity_id", n)
    return board.select("type", "year", "side", F.col("position").cast("int"),
                        "entity_id", "co2_per_km")


def entity_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return entity_leaderboard_frame(_base(spark, root))


def operator_leaderboard_frame(base: DataFrame, n: int = 10, min_vehicles: int = 5,
                               max_cv: float = 0.5) -> DataFrame:
    """Top and bottom operators per (type, year) by Sum(co2)/Sum(km)."""
    rows = base.where(F.col("co2").isNotNull() & F.col("type").isNotNull()
                      & F.col("operator_id").isNotNull())
    per = rows.groupBy("operator_id", "type", "year").agg(
        F.try_divide(F.sum("co2"), F.sum("km")).alias("value"),
        F.count(F.lit(1)).alias("n_vehicles"))
    stab = per.groupBy("operator_id", "type").agg(
        F.try_divide(F.stddev_pop("value"), F.avg("value")).alias("_cv"))
    eligible = (per.where(F.col("n_vehicles") >= min_vehicles)
                   .join(stab.where(F.col("_cv") <= max_cv), ["operator_id", "type"], "left_semi"))
    board = _board(eligible, ["type", "year"], "value", "operator_id", n)
    return board.select("type", "year", "side", F.col("position").cast("int"),
                        "operator_id", "value", "n_vehicles")


def operator_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return operator_leaderboard_frame(_base(spark, root))


# ----------------------------------------------------------------- payloads

JSON_OPTIONS = {"ignoreNullFields": "false"}


def operator_payload_frame(op_year: DataFrame, vs_fleet: DataFrame) -> DataFrame:
    """One JSON document per operator describing its latest year."""
    latest = (op_year.groupBy("operator_id").agg(F.max("year").alias("year"))
              .join(op_year, OP_YEAR)
              .join(vs_fleet.select(*OP_YEAR, "mean_percentile", "efficiency_vs_fleet"),
                    OP_YEAR, "left"))
    doc = F.struct("operator_id", "year", "fleet_size", "avg_co2_per_km", "weighted_efficiency",
                   "mean_percentile", "efficiency_vs_fleet",
                   F.col("composition_vector").alias("composition"))
    return latest.select("operator_id", F.to_json(doc, JSON_OPTIONS).alias("payload"))


def operator_payload(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored(spark, root)
    return operator_payload_frame(operator_year_frame(scored), operator_vs_fleet_frame(scored))


# --------------------------------------------------------- similar operators

# Cosines are compared on 12 decimals; a squared distance is twice 1 - cosine.
COSINE_MARGIN = 4e-12


def operator_vs_similar_frame(base: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` operators of the same year with the most similar type mix.

    Cosine similarity of share vectors ranks like Euclidean distance between
    the vectors scaled to unit length. The search returns every operator up to
    the distance of the ``k``-th, with a margin for rounding; the final order
    uses the cosine itself, ties by operator id.
    """
    comp = materialize(fleet_composition_frame(features.with_size_bucket(base)).where(
        F.col("dimension") == "type"))
    types = sorted(r["value"] for r in comp.select("value").distinct().collect())
    vec = comp.groupBy(*OP_YEAR).agg(*[
        F.coalesce(F.sum(F.when(F.col("value") == t, F.col("share"))), F.lit(0.0)).alias(f"_s{i}")
        for i, t in enumerate(types)])
    norm = F.sqrt(sum((F.col(f"_s{i}") * F.col(f"_s{i}") for i in range(len(types))), F.lit(0.0)))
    unit = materialize(vec.withColumn("_norm", norm).where(F.col("_norm") > 0).select(
        *OP_YEAR, *[(F.col(f"_s{i}") / F.col("_norm")).alias(f"_u{i}") for i in range(len(types))],
        *[F.col(f"_s{i}") for i in range(len(types))], "_norm"))
    near = neighbours.near_points(
        unit, ["year"], [f"_u{i}" for i in range(len(types))], "operator_id", k,
        margin=COSINE_MARGIN).select(*OP_YEAR, F.explode("near.peer_id").alias("peer_id"))
    other = unit.select(F.col("operator_id").alias("peer_id"), "year",
                        *[F.col(f"_s{i}").alias(f"_o{i}") for i in range(len(types))],
                        F.col("_norm").alias("_onorm"))
    pairs = near.join(unit, ["operator_id", "year"]).join(other, ["peer_id", "year"])
    dot = sum((F.col(f"_s{i}") * F.col(f"_o{i}") for i in range(len(types))), F.lit(0.0))
    pairs = pairs.withColumn("cosine", dot / (F.col("_norm") * F.col("_onorm")))
    # Cosines equal in exact arithmetic can differ in the last bit depending on
    # the order of operations; ranking on 12 decimals lets such ties fall to
    # the operator id as intended.
    w = Window.partitionBy(*OP_YEAR).orderBy(F.desc(F.round("cosine", 12)), "peer_id")
    ranked = pairs.withColumn("similar_rank", F.row_number().over(w)).where(
        F.col("similar_rank") <= k)
    eff = operator_year_frame(base).select(*OP_YEAR, "weighted_efficiency")
    own = eff.withColumnRenamed("weighted_efficiency", "own_efficiency")
    oth = eff.select(F.col("operator_id").alias("peer_id"), "year",
                     F.col("weighted_efficiency").alias("other_efficiency"))
    out = ranked.join(own, OP_YEAR, "left").join(oth, ["peer_id", "year"], "left")
    return out.select("operator_id", "year", F.col("similar_rank").cast("int"),
                      F.col("peer_id").alias("similar_operator_id"), "cosine",
                      "own_efficiency", "other_efficiency",
                      (F.col("own_efficiency") - F.col("other_efficiency")).alias("efficiency_gap"))


def operator_vs_similar(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return operator_vs_similar_frame(_base(spark, root), k)


# ------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements over the same tables that state what the jobs return.
# They reuse the panel, band and peer steps of the benchmark statements.

_PANEL_SQL = KEPT_PANEL_SQL

OPERATOR_YEAR_SQL = _PANEL_SQL + """
, ops AS (SELECT * FROM base WHERE operator_id IS NOT NULL),
agg AS (
  SELECT operator_id, year, count(*) AS fleet_size, avg(co2_per_km) AS avg_co2_per_km,
         sum(CASE WHEN co2 IS NOT NULL AND km IS NOT NULL THEN co2 END)
           / nullif(sum(CASE WHEN co2 IS NOT NULL AND km IS NOT NULL THEN km END), 0)
           AS weighted_efficiency
  FROM ops GROUP BY operator_id, year),
counts AS (
  SELECT operator_id, year, type, count(*) AS n FROM ops WHERE type IS NOT NULL
  GROUP BY operator_id, year, type),
comp AS (
  SELECT operator_id, year,
         map_from_entries(list(struct_pack(k := type, v := share))) AS composition_vector
  FROM (SELECT *, n / sum(n) OVER (PARTITION BY operator_id, year) AS share FROM counts)
  GROUP BY operator_id, year)
SELECT a.operator_id, a.year, a.fleet_size, a.avg_co2_per_km, a.weighted_efficiency,
       coalesce(c.composition_vector, MAP {}) AS composition_vector
FROM agg a LEFT JOIN comp c USING (operator_id, year)
"""

FLEET_COMPOSITION_SQL = _PANEL_SQL + """
, ops AS (SELECT operator_id, year, type, CAST(size_bucket AS VARCHAR) AS sb FROM banded
          WHERE operator_id IS NOT NULL),
long AS (SELECT operator_id, year, 'type' AS dimension, type AS value FROM ops
         UNION ALL SELECT operator_id, year, 'size_bucket', sb FROM ops),
c AS (SELECT operator_id, year, dimension, value, count(*) AS n FROM long
      WHERE value IS NOT NULL GROUP BY operator_id, year, dimension, value)
SELECT *, n / sum(n) OVER (PARTITION BY operator_id, year, dimension) AS share FROM c
"""

OPERATOR_VS_FLEET_SQL = _PANEL_SQL + """
, fleet AS (
  SELECT year, sum(CASE WHEN co2 IS NOT NULL THEN co2 END)
                 / nullif(sum(CASE WHEN co2 IS NOT NULL THEN km END), 0) AS f
  FROM peer GROUP BY year),
ops AS (
  SELECT operator_id, year, count(*) AS n_vehicles, avg(percentile_co2) AS mean_percentile,
         sum(CASE WHEN co2 IS NOT NULL THEN co2 END)
           / nullif(sum(CASE WHEN co2 IS NOT NULL THEN km END), 0) AS own
  FROM peer WHERE operator_id IS NOT NULL GROUP BY operator_id, year)
SELECT operator_id, year, n_vehicles, mean_percentile, own / nullif(f, 0) AS efficiency_vs_fleet
FROM ops LEFT JOIN fleet USING (year)
"""

ENTITY_LEADERBOARD_SQL = _PANEL_SQL + """
, r AS (SELECT * FROM base WHERE co2_per_km IS NOT NULL AND type IS NOT NULL),
sizes AS (SELECT type, year FROM r GROUP BY type, year HAVING count(*) >= 5),
stable AS (SELECT entity_id FROM r GROUP BY entity_id
           HAVING stddev_pop(co2_per_km) / nullif(avg(co2_per_km), 0) <= 0.5),
e AS (SELECT r.* FROM r JOIN sizes USING (type, year)
      WHERE entity_id IN (SELECT entity_id FROM stable)),
t AS (SELECT type, year, 'top' AS side,
             row_number() OVER (PARTITION BY type, year ORDER BY co2_per_km, entity_id) AS p,
             entity_id, co2_per_km FROM e),
b AS (SELECT type, year, 'bottom' AS side,
             row_number() OVER (PARTITION BY type, year ORDER BY co2_per_km DESC, entity_id) AS p,
             entity_id, co2_per_km FROM e)
SELECT type, year, side, CAST(p AS INTEGER) AS position, entity_id, co2_per_km
FROM (SELECT * FROM t UNION ALL SELECT * FROM b) WHERE p <= 10
"""

OPERATOR_LEADERBOARD_SQL = _PANEL_SQL + """
, r AS (SELECT * FROM base WHERE co2 IS NOT NULL AND type IS NOT NULL
        AND operator_id IS NOT NULL),
per AS (SELECT operator_id, type, year, sum(co2) / nullif(sum(km), 0) AS value,
               count(*) AS n_vehicles FROM r GROUP BY operator_id, type, year),
stab AS (SELECT operator_id, type FROM per GROUP BY operator_id, type
         HAVING stddev_pop(value) / nullif(avg(value), 0) <= 0.5),
e AS (SELECT per.* FROM per JOIN stab USING (operator_id, type) WHERE n_vehicles >= 5),
t AS (SELECT type, year, 'top' AS side,
             row_number() OVER (PARTITION BY type, year ORDER BY value, operator_id) AS p,
             operator_id, value, n_vehicles FROM e),
b AS (SELECT type, year, 'bottom' AS side,
             row_number() OVER (PARTITION BY type, year ORDER BY value DESC, operator_id) AS p,
             operator_id, value, n_vehicles FROM e)
SELECT type, year, side, CAST(p AS INTEGER) AS position, operator_id, value, n_vehicles
FROM (SELECT * FROM t UNION ALL SELECT * FROM b) WHERE p <= 10
"""
