"""Jobs that write tables: the feature table, CSV reports, partition
refreshes, panel merges and appends, and JSON payloads for other systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import clustering, features, panel, peers
from fleetlens.plans import benchmark, forecasts
from fleetlens.plans.common import load
from fleetlens.session import materialize, run_folder
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA, replace_table

KEY = ["entity_id", "year"]
JSON_OPTIONS = {"ignoreNullFields": "false"}


# ------------------------------------------------------------ feature table

def features_frame(entity_year: DataFrame) -> DataFrame:
    """Per kept vehicle-year features under the feature table's names.

    The per-vehicle time features share one window (partitioned by vehicle,
    ordered by year), so they cost a single shuffle together.
    """
    base = materialize(panel.analysis_base(entity_year))
    banded = features.with_age_bucket(features.with_size_bucket(base))
    timed = features.with_trends(features.with_previous_year(banded), out_all=None)
    centres = [c["centre"] for c in clustering.fit_centres(base)]
    clustered = clustering.assign_clusters(timed, centres)
    scored = peers.with_peer_scores(clustered)
    m = F.col("co2_per_km")
    return scored.select(
        *KEY, "co2_per_km", "fuel_per_km",
        F.col("zscore_co2").alias("zscore_co2_peer"),
        F.col("percentile_co2").alias("percentile_co2_peer"),
        F.col("age_bucket").cast("string").alias("age_bucket"),
        F.col("size_bucket").cast("string").alias("size_bucket"),
        "co2_prev_1y", F.when(m.isNotNull(), F.col("trend_co2_3y")).alias("trend_co2_3y"),
        features.peer_group_label().alias("peer_group"),
        F.col("cluster").alias("cluster_id"), F.current_timestamp().alias("created_at"))


def features_table(spark: SparkSession, root: str,
                   table: str = "features_entity_year") -> DataFrame:
    """Per-vehicle-year features: replaces the rows of ``table`` and returns it."""
    return replace_table(features_frame(load(spark, root, "entity_year")), table)


# --------------------------------------------------------------- CSV export

REPORT_COLUMNS = ["entity_id", "year", "operator_id", "type", "co2_per_km", "percentile_co2",
                  "zscore_co2", "rank_in_type", "rank_global"]
REPORT_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("operator_id", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("co2_per_km", T.DoubleType()),
    T.StructField("percentile_co2", T.DoubleType()), T.StructField("zscore_co2", T.DoubleType()),
    T.StructField("rank_in_type", T.IntegerType()), T.StructField("rank_global", T.IntegerType()),
    T.StructField("year", T.IntegerType())])


CSV_OPTIONS = {"encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Annual CSV reports of the benchmark results, as read back from the files."""
    base = materialize(panel.analysis_base(load(spark, root, "entity_year")))
    return write_reports(benchmark.score_frame(base), out_dir or run_folder(spark, "reports"))


def write_reports(results: DataFrame, out_dir: str) -> DataFrame:
    """CSV reports (header line, UTF-8, empty field for null, quotes around
    empty text), one folder per year; returns the rows as read back from the
    files, which hold every text unchanged."""
    spark, rows = results.sparkSession, results.select(*REPORT_COLUMNS)
    (rows.write.mode("overwrite").partitionBy("year")
     .options(header=True, nullValue="", emptyValue='""', **CSV_OPTIONS).csv(out_dir))
    # An empty field reads as the null value, and only quoted text can be empty.
    back = (spark.read.schema(REPORT_SCHEMA)
            .options(header=True, nullValue="\u0001", emptyValue="", multiLine=True, **CSV_OPTIONS)
            .csv(out_dir))
    return back.select(*REPORT_COLUMNS)


# -------------------------------------------------------- partition refresh

DEFAULT_CUTOFF = "2025-01-01T00:00:00+00:00"


def cutoff_literal(cutoff: str):
    """A timestamp literal for an ISO-8601 instant (UTC unless it says otherwise),
    independent of the session time zone."""
    import datetime as dt

    moment = dt.datetime.fromisoformat(cutoff.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment)


def late_restatement_refresh(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                             results_dir: str | None = None) -> DataFrame:
    """Recompute peer results for the years touched by rows loaded at or after
    ``cutoff`` and overwrite only those year partitions of the results table.

    Peers and ranks stay within a year, so untouched years are not ranked at all.
    """
    results_dir = results_dir or run_folder(spark, "peer_results")
    ey = load(spark, root, "entity_year")
    affected = (ey.where(F.col("created_at") >= cutoff_literal(cutoff))
                .select("year").distinct())
    out = benchmark.score_frame(materialize(panel.analysis_base(ey)), affected).select(
        "entity_id", "year", "percentile_co2", "zscore_co2", "rank_in_type", "rank_global")
    out = materialize(out)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(results_dir))
    return out


# --------------------------------------------------------------- panel merge

def merge_versions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge update rows into a one-row-per-key panel.

    Both sides are reduced to their latest version per key; a key takes the
    later of the two. ``action`` is 'inserted' (key only in the updates),
    'updated' (an update won) or 'unchanged'. Merging the same updates again
    changes nothing.
    """
    old = panel.latest_versions(target).select(*KEY, F.col("_v").alias("_old"))
    new = panel.latest_versions(updates).select(*KEY, F.col("_v").alias("_new"))
    both = old.join(new, KEY, "full_outer")
    action = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNotNull() & (F.col("_new") > F.col("_old")), "updated")
              .otherwise("unchanged"))
    winner = F.when(F.col("_old").isNull(), F.col("_new")).when(F.col("_new").isNull(), F.col("_old")) \
        .otherwise(F.greatest("_old", "_new"))
    return both.select(*KEY, winner.alias("_v"), action.alias("action"))


def panel_upsert(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                 out_dir: str | None = None) -> DataFrame:
    """Merge rows loaded at or after ``cutoff`` into the panel as it stood
    before; write the merged one-row-per-key table and return the actions."""
    out_dir = out_dir or run_folder(spark, "panel_merged")
    ey = load(spark, root, "entity_year")
    ts = cutoff_literal(cutoff)
    merged = materialize(merge_versions(ey.where(F.col("created_at") < ts),
                                        ey.where(F.col("created_at") >= ts)))
    table = merged.select(*KEY, *panel.unpack_version(merged))
    table.write.mode("overwrite").partitionBy("year").parquet(out_dir)
    return merged.select(*KEY, "action")


def append_panel(spark: SparkSession, new_rows: DataFrame, table_dir: str,
                 mode: str = "append") -> DataFrame:
    """Write rows into a stored panel table partitioned by year.

    ``append`` adds all rows, ``replace`` makes the table exactly these rows,
    ``skip`` leaves out rows whose ``(entity_id, year)`` is already stored.
    Returns one row with the mode and the number of rows this write added,
    counted from the rows handed to the writer.
    """
    if mode not in ("append", "replace", "skip"):
        raise ValueError(f"unknown mode {mode!r}")
    rows = new_rows.select(*[f.name for f in ENTITY_YEAR_SCHEMA.fields])
    if mode == "skip":
        stored = spark.read.parquet(table_dir).select(*KEY).distinct()
        rows = rows.join(stored, KEY, "left_anti")
    rows = materialize(rows)
    written = rows.count()
    (rows.write.mode("overwrite" if mode == "replace" else "append")
     .partitionBy("year").parquet(table_dir))
    return spark.createDataFrame([(mode, written)], "mode string, rows_written bigint")


def read_panel_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """A panel table written by ``append_panel``, in the stored column order."""
    return spark.read.parquet(table_dir).select(*[f.name for f in ENTITY_YEAR_SCHEMA.fields])


# ------------------------------------------------------------------ payloads

def _payload_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The kept panel, and what a payload says about each benchmarked year."""
    ey = load(spark, root, "entity_year")
    # Read by the anomaly flags and the trend fits: computed once.
    base = materialize(panel.analysis_base(ey))
    banded = features.with_age_bucket(features.with_size_bucket(base))
    flagged = benchmark.anomaly_frame(banded)
    return base, flagged.select(
        "entity_id", "year", F.col("percentile_co2").alias("percentile"),
        features.peer_group_label().alias("peer_group"),
        F.coalesce("anomaly_flag", F.lit(False)).alias("anomaly_flag"))


def _forecast_lists(base: DataFrame) -> DataFrame:
    """``entity_id, fc``: each vehicle's trend forecasts by ascending horizon."""
    return forecasts.projections(forecasts.entity_fits(base)).groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "horizon", F.col("target_year").alias("year"), "point", "lower", "upper"))).alias("fc"))


def _payload_json() -> Column:
    empty = F.array().cast("array<struct<horizon:int,year:int,point:double,lower:double,"
                           "upper:double>>")
    return F.to_json(F.struct("entity_id", "year", "percentile", "peer_group", "anomaly_flag",
                              F.coalesce("fc", empty).alias("forecast")),
                     JSON_OPTIONS).alias("payload")


def entity_payload(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per vehicle about its latest benchmarked year:
    percentile, peer group, combined anomaly flag and trend forecasts."""
    base, rows = _payload_rows(spark, root)
    latest = rows.groupBy("entity_id").agg(F.max(F.struct(
        "year", "percentile", "peer_group", "anomaly_flag")).alias("l")).select("entity_id", "l.*")
    return latest.join(_forecast_lists(base), "entity_id", "left").select(
        "entity_id", _payload_json())


def rows_up_to_each_year(base: DataFrame) -> DataFrame:
    """For every vehicle-year the vehicle's rows up to it; the pair of vehicle
    and year takes the place of the vehicle id."""
    years = base.select("entity_id", F.col("year").alias("as_of"))
    return base.join(years, "entity_id").where("year <= as_of").withColumn(
        "entity_id", F.struct("entity_id", "as_of"))


def entity_payload_history(spark: SparkSession, root: str) -> DataFrame:
    """The payload of every benchmarked year. A year's forecasts come from the
    vehicle's rows up to that year; peers are those of the whole panel."""
    base, rows = _payload_rows(spark, root)
    known = _forecast_lists(rows_up_to_each_year(base)).select("entity_id.*", "fc")
    return rows.join(known.withColumnRenamed("as_of", "year"), ["entity_id", "year"],
                     "left").select("entity_id", "year", _payload_json())


# --------------------------------------------------------------- fingerprints

def fingerprint_frame(documents: DataFrame) -> DataFrame:
    """SHA-256 of each document's UTF-8 text and the size of its copy group.

    Copies are counted with a grouped aggregate joined back, so a digest
    shared by a large share of the documents is pre-aggregated, not gathered.
    """
    digests = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    counts = digests.groupBy("sha256").agg(F.count(F.lit(1)).alias("copies"))
    return digests.join(counts, "sha256").select("doc_id", "sha256", "copies")


def file_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint_frame(load(spark, root, "documents"))


# ------------------------------------------------------- SQL statements (DuckDB)

FILE_FINGERPRINT_SQL = """
WITH d AS (SELECT doc_id, sha256(coalesce(text, '')) AS sha256 FROM documents)
SELECT doc_id, sha256, count(*) OVER (PARTITION BY sha256) AS copies FROM d
"""
