"""Operator-year totals kept current while panel rows stream in.

Rows arrive in load order and may restate a vehicle-year loaded long ago. The
job keeps the *current version* of every ``(entity_id, year)`` as state and,
per micro-batch, recomputes the totals of the years the batch touched:

1. the batch is reduced to its latest version per key;
2. the stored state of the touched years (partition-pruned by year) is merged
   with it (the later version wins, so a merge can be repeated safely);
3. the merged years replace their state partitions and their totals
   partitions (dynamic partition overwrite).

Every write replaces whole year partitions with values that depend only on
the inputs, so a micro-batch re-run after a restart writes the same files:
with Structured Streaming's checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null, positive, text_nan_to_null
from fleetlens.operators import panel
from fleetlens.session import compute_once
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA

KEY = ["entity_id", "year"]
STATE_COLUMNS = [f.name for f in ENTITY_YEAR_SCHEMA.fields]
TOTALS_COLUMNS = ["operator_id", "year", "n_rows", "sum_co2", "sum_km", "weighted"]


def totals_of(current: DataFrame) -> DataFrame:
    """Totals per (operator, year) over current rows that pass the sanity
    filter and have a known operator."""
    kept = current.where(positive("km") & positive("fuel")).withColumn(
        "operator_id", text_nan_to_null("operator_id")).where(F.col("operator_id").isNotNull())
    co2 = nan_to_null("co2")
    return kept.groupBy("operator_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(co2).alias("sum_co2"),
        F.sum("km").alias("sum_km"),
        F.try_divide(F.sum(co2), F.sum(F.when(co2.isNotNull(), F.col("km")))).alias("weighted"))


def _overwrite_years(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def apply_batch(spark: SparkSession, batch: DataFrame, state_dir: str, totals_dir: str) -> None:
    """Fold one micro-batch of panel rows into the state and the totals."""
    years = [r["year"] for r in batch.select("year").distinct().collect()]
    if not years:
        return
    versions = batch.select(*STATE_COLUMNS)
    try:
        state = spark.read.parquet(state_dir).where(F.col("year").isin(*years))
        versions = versions.unionByName(state.select(*STATE_COLUMNS))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Unable to infer schema" not in str(exc):
            raise
    merged = panel.latest_versions(versions)
    # Computed once: both writes below read it, and the state partitions it
    # came from are about to be replaced.
    current = compute_once(merged.select(*KEY, *panel.unpack_version(merged)))
    _overwrite_years(current, state_dir)
    # A row without an operator for each touched year: a year that lost its last
    # valid row is replaced too.
    touched = spark.createDataFrame([(y,) for y in years], "year int")
    _overwrite_years(totals_of(current).unionByName(touched, allowMissingColumns=True), totals_dir)


def run_operator_totals(spark: SparkSession, rows: DataFrame, out_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Consume a stream of panel rows to the end and return the totals.

    ``rows`` is a streaming DataFrame in the stored panel's schema. Progress
    is checkpointed under ``checkpoint_dir``; running again with the same
    folders resumes after the last committed micro-batch.
    """
    state_dir, totals_dir = f"{out_dir}/state", f"{out_dir}/totals"
    query = (rows.writeStream
             .foreachBatch(lambda batch, _id: apply_batch(spark, batch, state_dir, totals_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(totals_dir).where(
        F.col("operator_id").isNotNull()).select(*TOTALS_COLUMNS)
