"""Summaries and lookups over the stored panel and the ingestion ledger,
plus data-quality jobs (quarantine, missing-value flags, yearly report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import panel
from fleetlens.plans.common import load
from fleetlens.session import run_folder
from fleetlens.sources.tables import (ENTITY_YEAR_SCHEMA, UPLOAD_LOG_SCHEMA, read_or_empty,
                                      table_path, write_table)

STORED_TABLES = ["entity_year", "upload_log", "report_files", "sheet_rows", "co2_limits"]


def _ey(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "entity_year")


def _known_text(c: str):
    """Non-null and not the stored text 'nan'."""
    return F.col(c).isNotNull() & (F.col(c) != "nan")


# ------------------------------------------------------------------ lookups

def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicle ids of the stored panel."""
    return _ey(spark, root).select("entity_id").distinct()


def years_available(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null reporting years, ascending."""
    return (_ey(spark, root).select("year").where(F.col("year").isNotNull())
            .distinct().orderBy("year"))


def top_operators(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` operators with most stored rows; ties by operator id."""
    return (_ey(spark, root).where(_known_text("operator_id"))
            .groupBy("operator_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), "operator_id").limit(n))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per vehicle type."""
    return (_ey(spark, root).where(_known_text("type"))
            .groupBy("type").agg(F.count(F.lit(1)).alias("n_rows")))


def type_averages(spark: SparkSession, root: str) -> DataFrame:
    """Row count, mean CO2 and mean distance per type (NaN as missing)."""
    return (_ey(spark, root).where(_known_text("type"))
            .groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(nan_to_null("co2")).alias("avg_co2"),
                 F.avg(nan_to_null("km")).alias("avg_km")))


LOOKUP_COLUMNS = panel.PANEL_COLUMNS + ["created_at"]


def entity_history(entity_year: DataFrame, entity_id: str, limit: int = 10) -> DataFrame:
    """One vehicle's stored rows by year, then load time; the first ``limit``."""
    return (entity_year.where(F.col("entity_id") == entity_id)
            .orderBy("year", "created_at").limit(limit).select(*LOOKUP_COLUMNS))


def type_year_rows(entity_year: DataFrame, vehicle_type: str, year: int) -> DataFrame:
    """All stored rows of one type (exact text) in one year."""
    return (entity_year.where((F.col("type") == vehicle_type) & (F.col("year") == year))
            .select(*LOOKUP_COLUMNS))


def panel_lookup(spark: SparkSession, root: str, entity_id: str | None = None,
                 limit: int = 10, vehicle_type: str | None = None,
                 year: int | None = None) -> DataFrame:
    """Look up one vehicle's history, or one type in one year.

    Without parameters, shows the vehicle with most stored rows (smallest id
    on ties); that id is the only value brought to the driver.
    """
    ey = _ey(spark, root)
    if vehicle_type is not None and year is not None:
        return type_year_rows(ey, vehicle_type, year)
    if entity_id is None:
        entity_id = (ey.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
                     .orderBy(F.desc("n"), "entity_id").first()["entity_id"])
    return entity_history(ey, entity_id, limit)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles, years present, stored rows and logged files.

    Both tables are projected to one shape and unioned so that a single
    aggregate produces the row; an absent table reads as empty.
    """
    ey = read_or_empty(spark, table_path(root, "entity_year"), ENTITY_YEAR_SCHEMA)
    log = read_or_empty(spark, table_path(root, "upload_log"), UPLOAD_LOG_SCHEMA)
    rows = (ey.select("entity_id", "year", F.lit(None).cast("string").alias("file_hash"),
                      F.lit(1).alias("is_panel"))
            .unionByName(log.select(F.lit(None).cast("string").alias("entity_id"),
                                    F.lit(None).cast("int").alias("year"), "file_hash",
                                    F.lit(0).alias("is_panel"))))
    return rows.agg(
        F.countDistinct("entity_id").alias("total_entities"),
        F.sort_array(F.collect_set("year")).alias("years_available"),
        F.coalesce(F.sum("is_panel"), F.lit(0)).cast("long").alias("total_records"),
        F.countDistinct("file_hash").alias("uploads_log_count"))


def sql_query(spark: SparkSession, root: str, sql: str | None = None,
              params: list | None = None) -> DataFrame:
    """Run a caller's SELECT with positional ``?`` parameters over the stored
    tables, which are exposed as temporary views under their own names."""
    for name in STORED_TABLES:
        load(spark, root, name).createOrReplaceTempView(name)
    if sql is None:
        sql = ("SELECT type, count(*) AS n_rows, avg(co2) AS avg_co2, avg(km) AS avg_km "
               "FROM entity_year WHERE year >= ? AND type IS NOT NULL GROUP BY type")
        params = [2020]
    return spark.sql(sql, args=list(params) if params else None)


# -------------------------------------------------------------- estimates

def approx_distinct_entities(spark: SparkSession, root: str, rsd: float = 0.01,
                             exact_below: int = 100) -> DataFrame:
    """Estimated distinct vehicles per (year, operator).

    A HyperLogLog++ sketch per group gives the estimate. Small groups, where
    a sketch can be off by one, are recounted exactly; only the rows of groups
    whose estimate is below twice ``exact_below`` take part in that recount.
    """
    ey = _ey(spark, root).select("year", "operator_id", "entity_id")
    keys = ["year", "operator_id"]
    est = ey.groupBy(*keys).agg(F.approx_count_distinct("entity_id", rsd).alias("_est"))
    small = est.where(F.col("_est") < 2 * exact_below).select(*keys)
    exact = (ey.join(small, [ey[k].eqNullSafe(small[k]) for k in keys], "left_semi")
             .groupBy(*keys).agg(F.countDistinct("entity_id").alias("_exact")))
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(est["year"], est["operator_id"],
                         F.coalesce("_exact", "_est").cast("long").alias("est_vehicles"))


def approx_median_intensity(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch median of CO2 per km per (type, year) over kept rows."""
    base = panel.analysis_base(_ey(spark, root)).where(F.col("co2_per_km").isNotNull())
    return (base.groupBy("type", "year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("co2_per_km", 0.5, accuracy).alias("median_co2_per_km")))


# ----------------------------------------------------------- data quality

def quarantine_reason(fuel, km):
    """'negative_fuel' or 'zero_km_with_fuel' for impossible values, else null."""
    return (F.when(fuel < 0, F.lit("negative_fuel"))
            .when((km == 0) & (fuel > 0), F.lit("zero_km_with_fuel")))


def flag_impossible(entity_year: DataFrame) -> DataFrame:
    """Every stored row with ``quarantined`` and ``reason``; NaN is missing."""
    reason = quarantine_reason(nan_to_null("fuel"), nan_to_null("km"))
    return (entity_year.withColumn("reason", reason)
            .withColumn("quarantined", F.col("reason").isNotNull()))


def quarantine_impossible(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split stored rows into usable and quarantined ones in one pass.

    The flagged rows are written once, partitioned by ``quarantined``: the
    ``quarantined=true`` folder is the quarantine table (with its reason),
    ``quarantined=false`` the usable rows for the next steps. The result is
    read back from what was written.
    """
    out_dir = out_dir or run_folder(spark, "quarantine")
    flagged = flag_impossible(_ey(spark, root))
    write_table(flagged, out_dir, partition_by=["quarantined"])
    written = spark.read.parquet(out_dir)
    return written.select("entity_id", "year", "created_at",
                          F.col("quarantined").cast("boolean").alias("quarantined"), "reason")


def missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value flags on the current panel; intensities only where valid."""
    cur = panel.current_panel(_ey(spark, root))
    for c in ("fuel", "km", "co2", "voluntary_a", "voluntary_b"):
        cur = cur.withColumn(c, nan_to_null(c))
    km_ok = F.col("km") > 0
    return cur.select(
        "entity_id", "year",
        F.col("fuel").isNull().alias("is_missing_fuel"),
        F.col("km").isNull().alias("is_missing_km"),
        F.col("voluntary_a").isNull().alias("is_missing_voluntary_a"),
        F.col("voluntary_b").isNull().alias("is_missing_voluntary_b"),
        (F.col("fuel").isNotNull() & F.col("km").isNotNull()).alias("critical_ok"),
        F.when(km_ok, F.col("fuel") / F.col("km")).alias("fuel_per_km"),
        F.when(km_ok, F.col("co2") / F.col("km")).alias("co2_per_km"))


def _missing(c: str):
    """1 when the value is null or NaN, else 0."""
    return (F.col(c).isNull() | F.isnan(F.col(c))).cast("long")


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly counts of repeats, impossible values and missing metrics.

    Aggregates first per (year, entity) and then per year, so that both
    steps are pre-aggregated on the map side.
    """
    ey = flag_impossible(_ey(spark, root))
    late_after = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                  F.lit(0), F.lit("UTC"))
    per_key = ey.groupBy("year", "entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quarantined").cast("long")).alias("quarantined"),
        F.sum(_missing("fuel")).alias("mf"), F.sum(_missing("km")).alias("mk"),
        F.sum(_missing("co2")).alias("mc"),
        F.sum((~_known_text("type")).cast("long")).alias("nt"),
        F.sum((F.col("created_at") >= late_after).cast("long")).alias("late"))
    return per_key.groupBy("year").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("rows") > 1).alias("n_repeated_keys"),
        F.sum("quarantined").alias("n_quarantined"),
        F.sum("mf").alias("n_missing_fuel"), F.sum("mk").alias("n_missing_km"),
        F.sum("mc").alias("n_missing_co2"), F.sum("nt").alias("n_null_type"),
        F.sum("late").alias("n_late"))



# ------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements over the same tables that state what the jobs return.

DISTINCT_ENTITIES_SQL = "SELECT DISTINCT entity_id FROM entity_year"

YEARS_AVAILABLE_SQL = """
SELECT DISTINCT year FROM entity_year WHERE year IS NOT NULL ORDER BY year
"""

TOP_OPERATORS_SQL = """
SELECT operator_id, count(*) AS n_rows FROM entity_year
WHERE operator_id IS NOT NULL AND operator_id <> 'nan'
GROUP BY operator_id ORDER BY n_rows DESC, operator_id LIMIT 10
"""

TYPE_DISTRIBUTION_SQL = """
SELECT type, count(*) AS n_rows FROM entity_year
WHERE type IS NOT NULL AND type <> 'nan' GROUP BY type
"""

TYPE_AVERAGES_SQL = """
SELECT type, count(*) AS n_rows,
       avg(CASE WHEN isnan(co2) THEN NULL ELSE co2 END) AS avg_co2,
       avg(CASE WHEN isnan(km) THEN NULL ELSE km END) AS avg_km
FROM entity_year WHERE type IS NOT NULL AND type <> 'nan' GROUP BY type
"""

PANEL_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT *, CASE WHEN isnan(fuel) THEN NULL ELSE fuel END AS f,
            CASE WHEN isnan(km) THEN NULL ELSE km END AS k
  FROM entity_year),
per_key AS (
  SELECT year, entity_id, count(*) AS rows,
         sum(CASE WHEN f < 0 OR (k = 0 AND f > 0) THEN 1 ELSE 0 END) AS q,
         sum(CASE WHEN f IS NULL THEN 1 ELSE 0 END) AS mf,
         sum(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS mk,
         sum(CASE WHEN co2 IS NULL OR isnan(co2) THEN 1 ELSE 0 END) AS mc,
         sum(CASE WHEN type IS NULL OR type = 'nan' THEN 1 ELSE 0 END) AS nt,
         sum(CASE WHEN created_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0)
                  THEN 1 ELSE 0 END) AS late
  FROM f GROUP BY year, entity_id)
SELECT year, sum(rows) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE rows > 1) AS n_repeated_keys, sum(q) AS n_quarantined,
       sum(mf) AS n_missing_fuel, sum(mk) AS n_missing_km, sum(mc) AS n_missing_co2,
       sum(nt) AS n_null_type, sum(late) AS n_late
FROM per_key GROUP BY year
"""

MISSING_FLAGS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, year
                                 ORDER BY updated_at DESC, created_at DESC,
                                 operator_id DESC NULLS LAST, type DESC NULLS LAST,
                                 size DESC NULLS LAST, age DESC NULLS LAST,
                                 fuel DESC NULLS LAST, co2 DESC NULLS LAST,
                                 km DESC NULLS LAST, voluntary_a DESC NULLS LAST,
                                 voluntary_b DESC NULLS LAST) AS rn
    FROM entity_year) WHERE rn = 1),
n AS (
  SELECT entity_id, year,
         CASE WHEN isnan(fuel) THEN NULL ELSE fuel END AS fuel,
         CASE WHEN isnan(km) THEN NULL ELSE km END AS km,
         CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
         CASE WHEN isnan(voluntary_a) THEN NULL ELSE voluntary_a END AS va,
         CASE WHEN isnan(voluntary_b) THEN NULL ELSE voluntary_b END AS vb
  FROM cur)
SELECT entity_id, year, fuel IS NULL AS is_missing_fuel, km IS NULL AS is_missing_km,
       va IS NULL AS is_missing_voluntary_a, vb IS NULL AS is_missing_voluntary_b,
       fuel IS NOT NULL AND km IS NOT NULL AS critical_ok,
       CASE WHEN km > 0 THEN fuel / km END AS fuel_per_km,
       CASE WHEN km > 0 THEN co2 / km END AS co2_per_km
FROM n
"""
