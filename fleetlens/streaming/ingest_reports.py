"""Continuous report ingestion: received files stream in and are loaded once.

Each micro-batch of received files is ingested like a batch (see
``plans.ingest``) against the panel and ledger as they stand after all
earlier micro-batches. Everything a micro-batch writes lives under its own
``batch_id=<n>`` folders (panel rows, ledger rows, per-file results) and is
replaced when the same micro-batch runs again after a restart; the state a
micro-batch reads comes only from smaller batch ids. Together with the
Structured Streaming checkpoint this loads every file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import ingest
from fleetlens.session import compute_once
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA, UPLOAD_LOG_SCHEMA

RESULT_COLUMNS = ["file_path", "file_hash", "status", "rows_parsed", "rows_ingested", "message"]
PANEL_COLUMNS = [f.name for f in ENTITY_YEAR_SCHEMA.fields]
LEDGER_COLUMNS = [f.name for f in UPLOAD_LOG_SCHEMA.fields]


def _earlier(spark: SparkSession, path: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id`` (None if none yet)."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Unable to infer schema" in str(exc):
            return None
        raise
    return df.where(F.col("batch_id") < batch_id).select(*columns)


def ingest_micro_batch(spark: SparkSession, files: DataFrame, batch_id: int,
                       sheet_rows: DataFrame, upload_log: DataFrame, stored: DataFrame,
                       out_dir: str) -> None:
    """Ingest one micro-batch of received files."""
    panel_dir, ledger_dir = f"{out_dir}/entity_year", f"{out_dir}/upload_log"
    ledger = upload_log.select(*LEDGER_COLUMNS)
    panel = stored.select(*PANEL_COLUMNS)
    earlier_ledger = _earlier(spark, ledger_dir, batch_id, LEDGER_COLUMNS + ["batch_id"])
    if earlier_ledger is not None:
        committed = earlier_ledger.select("batch_id").distinct()
        ledger = ledger.unionByName(earlier_ledger.drop("batch_id"))
        earlier_rows = _earlier(spark, panel_dir, batch_id, PANEL_COLUMNS + ["batch_id"])
        if earlier_rows is not None:
            panel = panel.unionByName(
                earlier_rows.join(committed, "batch_id", "left_semi").select(*PANEL_COLUMNS))
    # Planning reads the rows several times: only those of this micro-batch.
    own_rows = compute_once(sheet_rows.join(files.select("file_path"), "file_path", "left_semi"))
    plan = ingest.plan_batch(files, own_rows, ledger, panel)
    results = plan["results"].cache()
    tag = F.lit(batch_id).cast("long").alias("batch_id")
    stamp = F.current_timestamp()
    rows = plan["rows"].select(
        *[F.col(c) for c in ingest.CONFORMED],
        F.lit(None).cast("double").alias("voluntary_a"),
        F.lit(None).cast("double").alias("voluntary_b"),
        stamp.alias("created_at"), stamp.alias("updated_at"), tag)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    # Panel rows first, then the ledger that makes them visible.
    rows.write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(panel_dir)
    (results.where(F.col("status") != "skipped").select(
        F.col("file_path").alias("filepath"), F.col("file_name").alias("filename"), "file_hash",
        "rows_ingested", "status", F.col("message").alias("error_message"),
        stamp.alias("uploaded_at"), tag)
     .write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(ledger_dir))
    (results.select(*RESULT_COLUMNS, tag)
     .write.mode("overwrite").options(**dynamic).partitionBy("batch_id")
     .parquet(f"{out_dir}/results"))
    results.unpersist()


def run_stream_ingest(spark: SparkSession, files: DataFrame, sheet_rows: DataFrame,
                      upload_log: DataFrame, stored: DataFrame, out_dir: str,
                      checkpoint_dir: str) -> DataFrame:
    """Consume a stream of received files to the end; return per-file results.

    ``files`` is a streaming DataFrame in the landing manifest's schema. Run
    again with the same folders to resume after the last committed batch.
    """
    query = (files.writeStream
             .foreachBatch(lambda batch, batch_id: ingest_micro_batch(
                 spark, batch, batch_id, sheet_rows, upload_log, stored, out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/results").select(*RESULT_COLUMNS)
