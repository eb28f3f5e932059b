"""Report ingestion: from received files to stored panel rows, exactly once.

A batch is every received file in ``received_at, file_path`` order. For each
file the job decides, in this order: ``skipped`` (identical content already
loaded successfully, in the ledger or earlier in the batch), ``error``
(rejected by the scan or no decoded rows), ``validation_failed`` (missing
required columns, or two columns with one numeric name), ``error`` (a year
with a fraction, or a key conflict), else ``success``.

Key conflicts are resolved without pairing files: a file is accepted when,
for every one of its keys, no earlier accepted file holds the key (see
``resolve_conflicts``); typical batches settle in one or two rounds. Content hashes take part as extra keys, so a later copy
of an accepted file is recognised as ``skipped`` in the same rounds.

Writes are ordered for crash safety: accepted rows go to a new batch folder
of the panel, then the ledger rows (tagged with the batch id) are appended.
Readers take panel batches only through a semi-join to ledger batch ids, so
a crash between the two writes leaves no visible rows and a rerun loads the
files again, once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.aliases import NUMERIC_COLUMNS
from fleetlens.operators import panel, sheets
from fleetlens.plans.common import load
from fleetlens.session import compute_once, materialize, run_folder
from fleetlens.sources.tables import (ENTITY_YEAR_SCHEMA, UPLOAD_LOG_SCHEMA, empty_table,
                                      read_or_empty, replace_table)
from fleetlens.sources.workbooks import decode_workbooks

FILE = "file_path"
LEDGER_COLUMNS = [f.name for f in UPLOAD_LOG_SCHEMA.fields]
PANEL_COLUMNS = [f.name for f in ENTITY_YEAR_SCHEMA.fields]


def _inputs(spark: SparkSession, root: str):
    return (load(spark, root, "report_files"), load(spark, root, "sheet_rows"),
            load(spark, root, "upload_log"), load(spark, root, "entity_year"))


ORDER_TYPE = "struct<received_at:timestamp,file_path:string>"


def _ordered(report_files: DataFrame) -> DataFrame:
    """Batch position of each file as a comparable ``(received_at, file_path)``
    struct, so ordering needs no global sort."""
    return report_files.withColumn("_order", F.struct("received_at", FILE))


# ------------------------------------------------------------ sheet jobs

def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Extension and acceptance of every received file."""
    return sheets.scan_files(load(spark, root, "report_files"))


def sheet_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's sheets with names and row counts."""
    return sheets.sheet_catalog(load(spark, root, "sheet_rows")).select(
        FILE, "sheet_idx", "sheet_name", "n_rows")


def sheet_select(spark: SparkSession, root: str) -> DataFrame:
    """The data sheet of each workbook."""
    return sheets.select_sheets(sheets.sheet_catalog(load(spark, root, "sheet_rows")))


def _header_rows(sheet_rows: DataFrame) -> DataFrame:
    extents = compute_once(sheets.sheet_extents(sheet_rows))
    return sheets.detect_header_rows(sheet_rows, extents, sheets.select_sheets(extents))


def header_detect(spark: SparkSession, root: str) -> DataFrame:
    """Header row of each workbook's data sheet."""
    return _header_rows(load(spark, root, "sheet_rows"))


def header_canonicalize(spark: SparkSession, root: str) -> DataFrame:
    """Canonical name of each header cell."""
    sr = load(spark, root, "sheet_rows")
    return sheets.header_cells(sr, compute_once(_header_rows(sr)))


def data_row_detect(spark: SparkSession, root: str) -> DataFrame:
    """First row with the most number-like cells, per sheet."""
    return sheets.first_data_rows(load(spark, root, "sheet_rows"))


def _layout(spark: SparkSession, root: str):
    return sheets.layout_and_rows(load(spark, root, "sheet_rows"),
                                  load(spark, root, "report_files"))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns found, missing required columns and null counts per file."""
    layout, _ = _layout(spark, root)
    return layout.select(FILE, "total_rows", "columns_found", "missing_required",
                         "null_counts", "is_valid")


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Lenient numbers of the numeric cells of valid files, one row per cell."""
    layout, rows = _layout(spark, root)
    joined = sheets.data_rows(rows, layout.where("is_valid"), "kept")
    per_col = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column"), sheets.cell_of(c).alias("raw"),
                 (F.array_position("kept", c) > 0).alias("present"))
        for c in NUMERIC_COLUMNS]), lambda x: x["present"])
    cells = joined.select(FILE, "row_idx", F.explode(per_col).alias("c"))
    return cells.select(FILE, "row_idx", F.col("c.column").alias("column"),
                        F.col("c.raw").alias("raw"),
                        sheets.decimal_number(F.col("c.raw")).alias("value"))


def entity_key(spark: SparkSession, root: str, digits: int = 12) -> DataFrame:
    """Vehicle id of each data row: the file's own where it has an id column, else
    from the reported name."""
    layout, rows = _layout(spark, root)
    named = layout.where(F.array_contains("kept", "entity_name"))
    joined = sheets.data_rows(rows, named, "kept")
    name = sheets.cell_of("entity_name")
    return joined.select(FILE, "row_idx", name.alias("entity_name"),
                         sheets.entity_id(name, sheets.cell_of("entity_id"), digits))


CONFORMED = ["entity_id", "year", "operator_id", "type", "size", "age", "fuel", "co2", "km"]


def conformed_rows(layout: DataFrame, rows: DataFrame, include_dup_numeric: bool = True,
                   key_digits: int = 12) -> DataFrame:
    """Conformed rows of valid files; a file with a fractional year is left out."""
    valid = layout.where("is_valid and whole_years")
    if not include_dup_numeric:
        valid = valid.where(~F.col("dup_numeric"))
    return sheets.conform(sheets.data_rows(rows, valid, "kept"), key_digits).drop("whole_year")


def conform_records(spark: SparkSession, root: str) -> DataFrame:
    """Panel columns of each data row of a valid file."""
    layout, rows = _layout(spark, root)
    return conformed_rows(layout, rows).select(FILE, "row_idx", *CONFORMED)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, kept and dropped per file for the completeness rule."""
    layout, rows = _layout(spark, root)
    conf = conformed_rows(layout, rows)
    return conf.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(sheets.complete(conf), 1)).alias("rows_kept")).withColumn(
        "rows_dropped", F.col("rows_in") - F.col("rows_kept"))


# ----------------------------------------------------------- skip and keys

def ledger_successes(upload_log: DataFrame) -> DataFrame:
    return upload_log.where(F.col("status") == "success").select(
        F.col("file_hash").alias("content_sha256")).distinct()


def skip_decisions(report_files: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Skip a file whose content has a logged success, or a later copy of
    content first seen earlier in this batch."""
    done = ledger_successes(upload_log).withColumn("_done", F.lit(True))
    ordered = _ordered(report_files).join(done, "content_sha256", "left")
    first = (ordered.where(F.col("_done").isNull())
             .groupBy("content_sha256").agg(F.min("_order").alias("_first")))
    out = ordered.join(first, "content_sha256", "left")
    skip = F.col("_done").isNotNull() | (F.col("_order") > F.col("_first"))
    return out.select(FILE, "content_sha256", F.coalesce(skip, F.lit(False)).alias("skip"))


def skip_ingested(spark: SparkSession, root: str) -> DataFrame:
    report_files, _, upload_log, _ = _inputs(spark, root)
    return skip_decisions(report_files, upload_log)


# So many keys of the earliest undecided files are settled in one task.
BLOCK_KEYS = 200_000


def _settled_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide files one after the other. Rows come in file order; the last file
    may be cut off and stays undecided."""
    held, keys, current, good = set(), [], None, True
    orders, accepted, kind = [], [], None
    for batch in batches:
        kind = batch.schema.field("_order").type
        for order, key, free, taken in zip(*(batch[c].to_pylist() for c in (
                "_order", "_key", "_free", "_taken")), strict=True):
            if order != current:
                if current is not None:
                    orders.append(current)
                    accepted.append(good)
                    held.update(keys if good else ())
                keys, current, good = [], order, True
            keys.append(key)
            good = good and (free or not (taken or key in held))
    if orders:
        yield pa.RecordBatch.from_arrays([pa.array(orders, kind), pa.array(accepted)],
                                         ["_order", "accepted"])


def resolve_conflicts(file_keys: DataFrame, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Accept files in batch order so that no two accepted files share a key.

    ``file_keys`` holds distinct ``(_order, _key)`` pairs of candidate files. An
    optional boolean ``_free`` marks keys that the file takes from later files
    but may itself share with earlier ones. Returns ``(_order, accepted)`` for
    every file in ``file_keys``.

    Only files that share a key take part. Each round decides the earliest of
    them in order, ``block_keys`` keys in one task, so a chain of conflicts is
    followed to its end at once. At the same time all others are rejected that
    share a key with an earlier accepted file, and accepted where they are the
    earliest undecided holder of all their keys. Rounds go on until no file is
    undecided.
    """
    spark = file_keys.sparkSession
    if "_free" not in file_keys.columns:
        file_keys = file_keys.withColumn("_free", F.lit(False))
    shared = (file_keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_holders"))
              .where(F.col("_holders") > 1).select("_key"))
    pending = contested = materialize(file_keys.join(shared, "_key", "left_semi"))
    files = file_keys.select("_order").distinct()
    decided = spark.createDataFrame([], f"_order {ORDER_TYPE}, accepted boolean")
    while not pending.isEmpty():
        first_open = pending.groupBy("_key").agg(F.min("_order").alias("_first_open"))
        first_acc = (contested.join(decided.where("accepted"), "_order", "left_semi")
                     .groupBy("_key").agg(F.min("_order").alias("_first_acc")))
        state = pending.join(first_open, "_key").join(first_acc, "_key", "left").select(
            "_order", "_key", "_free", (F.col("_first_open") == F.col("_order")).alias("_first"),
            F.coalesce(F.col("_first_acc") < F.col("_order"), F.lit(False)).alias("_taken"))
        state = materialize(state)
        decision = state.groupBy("_order").agg(
            F.max(~F.col("_free") & F.col("_taken")).alias("_blocked"),
            F.min(F.col("_free") | F.col("_first")).alias("_earliest"))
        new = decision.where("_blocked or _earliest").select(
            "_order", (~F.col("_blocked")).alias("accepted"))
        head = state.orderBy("_order").limit(block_keys).repartition(1).sortWithinPartitions(
            "_order").mapInArrow(_settled_in_order, decided.schema)
        decided = materialize(decided.unionByName(new.unionByName(head).distinct()))
        pending = materialize(pending.join(decided, "_order", "left_anti"))
    # Files without a shared key conflict with nobody.
    return files.join(decided, "_order", "left").select(
        "_order", F.coalesce("accepted", F.lit(True)).alias("accepted"))


def panel_key(entity_id, year):
    return F.concat(F.lit("k:"), entity_id, F.lit("|"), year.cast("string"))


def content_key(sha):
    return F.concat(F.lit("h:"), sha)


def plan_batch(report_files: DataFrame, sheet_rows: DataFrame, upload_log: DataFrame,
               stored: DataFrame, key_digits: int = 12,
               instructions: DataFrame | None = None) -> dict[str, DataFrame]:
    """Decide every file of a batch and the rows to load.

    Returns ``results`` (one row per file), ``conflicts`` (one row per file
    that reached the key check) and ``rows`` (accepted rows to append, with
    their file).

    ``instructions`` holds the sender's choices per file, see
    ``operators.sheets.layout_and_rows``; ``skip_duplicates`` false loads a file
    although its content was loaded before.
    """
    ordered = _ordered(report_files).select(FILE, "file_name", "content_sha256", "_order")
    if instructions is None:
        ordered = ordered.withColumn("_reload", F.lit(False))
    else:
        ordered = ordered.join(instructions.select(
            FILE, (~F.coalesce("skip_duplicates", F.lit(True))).alias("_reload")), FILE)
    done = ledger_successes(upload_log).withColumn("_ledger_skip", F.lit(True))
    scan = sheets.scan_files(report_files).select(FILE, "accepted", "reason")
    layout, rows = sheets.layout_and_rows(sheet_rows, report_files, instructions)
    # The batch's conformed rows feed several decisions: compute them once and
    # start the later plans from the checkpoint.
    conf = conformed_rows(layout, rows, include_dup_numeric=False, key_digits=key_digits)
    good_rows = compute_once(conf.where(sheets.complete(conf)))

    files = (ordered.join(done, "content_sha256", "left").join(scan, FILE, "left")
             .join(layout.select(FILE, "total_rows", "is_valid", "dup_numeric",
                                 "missing_required", (~F.col("whole_years")).alias("_bad_year")),
                   FILE, "left"))
    ledger_skip = F.coalesce(F.col("_ledger_skip"), F.lit(False)) & ~F.col("_reload")
    pre = (F.when(ledger_skip, "skipped")
           .when(~F.coalesce(F.col("accepted"), F.lit(False)), "error")
           .when(F.col("total_rows").isNull(), "error")
           .when(~F.col("is_valid") | F.col("dup_numeric"), "validation_failed")
           .when(F.coalesce(F.col("_bad_year"), F.lit(False)), "error"))
    files = compute_once(files.withColumn("_pre", pre))

    cand_rows = good_rows.join(files.where(F.col("_pre").isNull()).select(FILE, "_order"), FILE)
    keys = cand_rows.select(FILE, "_order", "entity_id", "year")
    dup = (keys.groupBy(FILE, "entity_id", "year").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(FILE, "entity_id", "year")
           .withColumn("_dup", F.lit(True)))
    # Only stored keys that the batch also holds matter: filter the stored
    # panel by the batch's keys first (a semi-join that adaptive execution can
    # broadcast when the batch is small) instead of de-duplicating it whole.
    batch_keys = keys.select("entity_id", "year").distinct()
    stored_keys = (stored.select("entity_id", "year")
                   .join(batch_keys, ["entity_id", "year"], "left_semi")
                   .distinct().withColumn("_stored", F.lit(True)))
    distinct_keys = (keys.select(FILE, "_order", "entity_id", "year").distinct()
                     .join(dup, [FILE, "entity_id", "year"], "left")
                     .join(stored_keys, ["entity_id", "year"], "left"))
    distinct_keys = compute_once(distinct_keys)
    local_bad = (distinct_keys.where(F.col("_dup").isNotNull() | F.col("_stored").isNotNull())
                 .select(FILE).distinct())
    candidates = files.where(F.col("_pre").isNull()).join(local_bad, FILE, "left_anti")
    file_keys = (distinct_keys.join(candidates.select(FILE), FILE, "left_semi")
                 .select("_order", panel_key(F.col("entity_id"), F.col("year")).alias("_key"),
                         F.lit(False).alias("_free"))
                 .unionByName(candidates.select(
                     "_order", content_key(F.col("content_sha256")).alias("_key"),
                     F.col("_reload").alias("_free"))))
    decision = compute_once(resolve_conflicts(compute_once(file_keys)))

    accepted = decision.where("accepted").join(
        files.select("_order", "content_sha256"), "_order")
    first_success = accepted.groupBy("content_sha256").agg(F.min("_order").alias("_first_ok"))
    batch_skip = (F.coalesce(F.col("_order") > F.col("_first_ok"), F.lit(False))
                  & ~F.col("_reload"))
    files = (files.join(first_success, "content_sha256", "left")
             .join(decision.withColumnRenamed("accepted", "_ok"), "_order", "left")
             .join(local_bad.withColumn("_local_bad", F.lit(True)), FILE, "left"))
    status = (F.when(ledger_skip | batch_skip, "skipped")
              .when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(F.coalesce(F.col("_local_bad"), F.lit(False)), "error")
              .when(F.col("_ok"), "success").otherwise("error"))
    files = files.withColumn("status", status)

    # Keys that block each file that reached the key check.
    acc_keys = (distinct_keys.join(decision.where("accepted"), "_order", "left_semi")
                .groupBy("entity_id", "year").agg(F.min("_order").alias("_first_acc")))
    reached = files.where(F.col("_pre").isNull() & (F.col("status") != "skipped"))
    blocking = (distinct_keys.join(acc_keys, ["entity_id", "year"], "left")
                .where(F.col("_dup").isNotNull() | F.col("_stored").isNotNull()
                       | (F.col("_first_acc") < F.col("_order")))
                .groupBy(FILE).agg(F.count(F.lit(1)).alias("_blocking")))
    conflicts = (reached.join(blocking, FILE, "left")
                 .select(FILE, (F.col("status") == "success").alias("accepted"),
                         F.when(F.col("status") == "success", F.lit(0))
                         .otherwise(F.coalesce("_blocking", F.lit(0))).cast("long")
                         .alias("n_conflicting_keys")))

    ingested = good_rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("_ingested"))
    files = files.join(ingested, FILE, "left")
    message = (F.when(F.col("status") == "success", F.lit(None).cast("string"))
               .when(ledger_skip, "File already uploaded")
               .when(batch_skip, "Same content loaded earlier in this batch")
               .when(F.col("reason").isNotNull(), F.concat(F.lit("Rejected file: "), "reason"))
               .when(F.col("total_rows").isNull(), "No decoded rows in the workbook")
               .when(F.col("status") == "validation_failed",
                     F.when(F.col("dup_numeric"), "Two columns map to one numeric column")
                     .otherwise(F.concat(F.lit("Missing required columns: "),
                                         F.array_join("missing_required", ", "))))
               .when(F.coalesce(F.col("_bad_year"), F.lit(False)), "A year is not a whole number")
               .otherwise("Vehicle-year keys conflict with stored or earlier rows"))
    is_skip = F.col("status") == "skipped"
    results = files.select(
        FILE, F.col("file_name"), F.col("content_sha256").alias("file_hash"), "status",
        F.when(is_skip, F.lit(0)).otherwise(F.coalesce("total_rows", F.lit(0)))
        .cast("long").alias("rows_parsed"),
        F.when(F.col("status") == "success", F.coalesce("_ingested", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_ingested"),
        message.alias("message"), "_order")
    load_rows = good_rows.join(results.where(F.col("status") == "success").select(FILE), FILE,
                               "left_semi")
    return {"results": results, "conflicts": conflicts, "rows": load_rows}


# --------------------------------------------------------------- the batch

def run_batch(spark: SparkSession, report_files: DataFrame, sheet_rows: DataFrame,
              upload_log: DataFrame, stored: DataFrame, panel_dir: str, ledger_dir: str,
              batch_id: str | None = None) -> DataFrame:
    """Ingest one batch: append accepted rows, then the ledger; return results."""
    plan = plan_batch(report_files, sheet_rows, upload_log, stored)
    return write_batch(plan, upload_log, panel_dir, ledger_dir, batch_id)[0]


def write_batch(plan: dict[str, DataFrame], upload_log: DataFrame, panel_dir: str,
                ledger_dir: str, batch_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write what ``plan_batch`` decided; returns the per-file results and the
    loaded rows with their file.

    ``panel_dir`` receives this batch's rows under ``batch_id=<id>/year=<y>``;
    ``ledger_dir`` receives one ledger row per attempted (not skipped) file,
    tagged with the batch id. The per-file results are checkpointed first so
    that both writes and the returned frame agree on every decision.
    """
    batch_id = batch_id or uuid.uuid4().hex
    results = plan["results"].cache()
    load_time = F.current_timestamp()
    loaded = plan["rows"].join(results.where(F.col("status") == "success").select(FILE),
                               FILE, "left_semi").select(FILE, *CONFORMED)
    rows = (loaded
            .select(*CONFORMED,
                    F.lit(None).cast("double").alias("voluntary_a"),
                    F.lit(None).cast("double").alias("voluntary_b"),
                    load_time.alias("created_at"), load_time.alias("updated_at")))
    rows.write.mode("append").parquet(f"{panel_dir}/batch_id={batch_id}")

    last = upload_log.agg(F.max("uploaded_at")).first()[0]
    stamp = F.current_timestamp()
    if last is not None:
        stamp = F.greatest(stamp, F.lit(last) + F.expr("INTERVAL 1 MICROSECOND"))
    ledger_rows = results.where(F.col("status") != "skipped").select(
        F.col(FILE).alias("filepath"), F.col("file_name").alias("filename"), "file_hash",
        "rows_ingested", "status", F.col("message").alias("error_message"),
        stamp.alias("uploaded_at"), F.lit(batch_id).alias("batch_id"))
    ledger_rows.write.mode("append").parquet(ledger_dir)
    return results, loaded


def committed_panel(spark: SparkSession, stored: DataFrame, panel_dir: str,
                    ledger_dir: str) -> DataFrame:
    """Stored rows plus the batch rows whose ledger rows were written."""
    batches = read_or_empty(spark, panel_dir, T.StructType(
        ENTITY_YEAR_SCHEMA.fields + [T.StructField("batch_id", T.StringType())]))
    ledger = spark.read.parquet(ledger_dir).select("batch_id").distinct()
    visible = batches.join(ledger, "batch_id", "left_semi").select(*PANEL_COLUMNS)
    return stored.select(*PANEL_COLUMNS).unionByName(visible)


def with_earlier_batches(spark: SparkSession, upload_log: DataFrame, stored: DataFrame,
                         out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ledger and the panel including what earlier runs committed under
    ``out_dir``, so that a rerun skips the files that they loaded."""
    path = f"{out_dir}/upload_log"
    earlier = read_or_empty(spark, path, T.StructType(
        UPLOAD_LOG_SCHEMA.fields + [T.StructField("batch_id", T.StringType())]))
    if earlier.isEmpty():
        return upload_log, stored
    # This run appends to the folders that it reads here.
    ledger = compute_once(upload_log.select(*LEDGER_COLUMNS).unionByName(
        earlier.select(*LEDGER_COLUMNS)))
    return ledger, compute_once(committed_panel(spark, stored, f"{out_dir}/entity_year", path))


def ingest_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load all received files into a copy-free extension of the stored panel.

    The stored tables in ``root`` are only read; new panel rows and ledger rows
    go under ``out_dir`` (a fresh folder under the checkpoint root by default).
    Running again with the same folder loads only what is not yet loaded.
    """
    out_dir = out_dir or run_folder(spark, "ingest")
    report_files, sheet_rows, upload_log, stored = _inputs(spark, root)
    upload_log, stored = with_earlier_batches(spark, upload_log, stored, out_dir)
    results = run_batch(spark, report_files, sheet_rows, upload_log, stored,
                        f"{out_dir}/entity_year", f"{out_dir}/upload_log")
    return results.select(FILE, "file_hash", "status", "rows_parsed", "rows_ingested", "message")


def workbook_grid(spark: SparkSession, root: str) -> DataFrame:
    """The cell texts of every sheet row of the delivered workbooks. A file or sheet
    that cannot be decoded has one row with its ``error``."""
    files = load(spark, root, "workbook_files")
    return decode_workbooks(files.select(F.col(FILE).alias("path"),
                                         F.coalesce("content", F.lit(b"")).alias("content")))


def ingest_workbooks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivered workbooks of ``workbook_files``, bytes and the sender's
    instructions, and return the rows that the panel gained, with their file."""
    return load_workbooks(spark, load(spark, root, "workbook_files"),
                          load(spark, root, "upload_log"), load(spark, root, "entity_year"),
                          out_dir or run_folder(spark, "workbooks"))


def workbooks_in(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a shared folder as ``load_workbooks`` takes them, without
    instructions."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path").alias(FILE), F.col("modificationTime").alias("received_at"), "content",
        F.lit(None).cast("string").alias("sheet_name"), F.lit(None).cast("int").alias("skip_rows"),
        F.lit(None).cast("int").alias("header_row"),
        F.lit(None).cast("boolean").alias("skip_duplicates"))


def load_workbooks(spark: SparkSession, files: DataFrame, upload_log: DataFrame,
                   stored: DataFrame, out_dir: str) -> DataFrame:
    """Decode workbooks and load them as one batch, exactly once.

    ``files`` has ``file_path, received_at, content`` and the sender's choices
    ``sheet_name, skip_rows, header_row, skip_duplicates``, null where this job
    decides. A file that cannot be read in whole, or lacks the named sheet, is an
    error in the ledger; one whose header is not where it should be fails
    validation. Rows and ledger go under ``out_dir``, the ledger last. Running
    again with the same folder loads no row twice.
    """
    upload_log, stored = with_earlier_batches(spark, upload_log, stored, out_dir)
    content = F.coalesce("content", F.lit(b""))
    report_files = files.select(
        FILE, F.substring_index(FILE, "/", -1).alias("file_name"), "received_at",
        F.length(content).cast("long").alias("size_bytes"),
        F.sha2(content, 256).alias("content_sha256"))
    instructions = files.select(FILE, "sheet_name", "skip_rows", "header_row", "skip_duplicates")
    # The bytes are read once; everything later uses these small tables.
    report_files, instructions = compute_once(report_files), compute_once(instructions)
    grid = compute_once(decode_workbooks(
        files.select(F.col(FILE).alias("path"), content.alias("content")), keep_errors=False))
    damaged = grid.where("error is not null").select(FILE).distinct()
    grid = grid.drop("error").join(damaged, FILE, "left_anti")
    plan = plan_batch(report_files, grid, upload_log, stored, instructions=instructions)
    return write_batch(plan, upload_log, f"{out_dir}/entity_year", f"{out_dir}/upload_log")[1]


def panel_rebuild(spark: SparkSession, root: str, panel_table: str = "entity_year",
                  ledger_table: str = "upload_log") -> DataFrame:
    """Load every received report afresh into an emptied panel and ledger, for
    instance after a change of loading rules.

    Both tables are created where they are missing, and cleared before anything is
    loaded, so their earlier rows have no effect. The panel is filled first and the
    ledger last. Returns the rows of the rebuilt panel with their file.
    """
    stored = empty_table(spark, panel_table, ENTITY_YEAR_SCHEMA)
    ledger = empty_table(spark, ledger_table, UPLOAD_LOG_SCHEMA)
    plan = plan_batch(load(spark, root, "report_files"), load(spark, root, "sheet_rows"),
                      ledger, stored)
    out_dir = run_folder(spark, "rebuild")
    loaded = write_batch(plan, ledger, f"{out_dir}/entity_year", f"{out_dir}/upload_log")[1]
    replace_table(spark.read.parquet(f"{out_dir}/entity_year").select(*PANEL_COLUMNS), panel_table)
    replace_table(spark.read.parquet(f"{out_dir}/upload_log").select(*LEDGER_COLUMNS), ledger_table)
    return loaded


def panel_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-years of the stored panel beside those of all received reports:
    how often each is stored and reported, and the smallest difference between
    the current stored CO2 and distance and any reported ones."""
    key = ["entity_id", "year"]
    layout, rows = _layout(spark, root)
    conf = conformed_rows(layout, rows)
    reported = conf.where(sheets.complete(conf)).select(FILE, *key, "co2", "km")
    stored = load(spark, root, "entity_year")

    def number(column: str):
        return F.when(~F.isnan(column), F.col(column)).alias(f"_{column}")

    current = panel.current_panel(stored).select(*key, number("co2"), number("km"))
    reported = reported.join(current, key, "left").groupBy(key).agg(
        F.count_distinct(FILE).alias("n_files"),
        F.min(F.abs(F.col("co2") - F.col("_co2"))).alias("co2_gap"),
        F.min(F.abs(F.col("km") - F.col("_km"))).alias("km_gap"))
    counted = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n_stored"))
    return counted.join(reported, key, "full").select(
        *key, F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
        F.coalesce("n_files", F.lit(0)).alias("n_files"), "co2_gap", "km_gap")


def batch_status(results: DataFrame) -> DataFrame:
    """Counts of a batch's outcomes."""
    return results.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(F.col("status") == "success").alias("successful"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(~F.col("status").isin("success", "skipped")).alias("failed"))


def ingest_batch_status(spark: SparkSession, root: str) -> DataFrame:
    report_files, sheet_rows, upload_log, stored = _inputs(spark, root)
    results = plan_batch(report_files, sheet_rows, upload_log, stored)["results"]
    return batch_status(results)


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance of each file that reached the key check, with blocking keys."""
    report_files, sheet_rows, upload_log, stored = _inputs(spark, root)
    return plan_batch(report_files, sheet_rows, upload_log, stored)["conflicts"]


def upload_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ledger after a batch: earlier rows plus one row per attempted file."""
    out_dir = out_dir or run_folder(spark, "ledger")
    report_files, sheet_rows, upload_log, stored = _inputs(spark, root)
    known, stored = with_earlier_batches(spark, upload_log, stored, out_dir)
    run_batch(spark, report_files, sheet_rows, known, stored,
              f"{out_dir}/entity_year", f"{out_dir}/upload_log")
    new = spark.read.parquet(f"{out_dir}/upload_log").select(*LEDGER_COLUMNS)
    return upload_log.select(*LEDGER_COLUMNS).unionByName(new)


# ------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements over the same tables that state what the jobs return.

WORKBOOK_SCAN_SQL = """
WITH e AS (
  SELECT file_path, size_bytes,
         CASE WHEN strpos(file_name, '.') > 0
              THEN '.' || lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS ext
  FROM report_files)
SELECT file_path, ext AS extension, ext IN ('.xlsx', '.xls') AND size_bytes > 0 AS accepted,
       CASE WHEN ext NOT IN ('.xlsx', '.xls') THEN 'bad_extension'
            WHEN size_bytes <= 0 THEN 'empty_file' END AS reason
FROM e
"""

SHEET_CATALOG_SQL = """
SELECT file_path, sheet_idx, min(sheet_name) AS sheet_name, count(*) AS n_rows
FROM sheet_rows GROUP BY file_path, sheet_idx
"""

SHEET_SELECT_SQL = """
WITH c AS (
  SELECT file_path, sheet_idx, min(sheet_name) AS sheet_name FROM sheet_rows
  GROUP BY file_path, sheet_idx),
p AS (
  SELECT *, CASE WHEN lower(sheet_name) LIKE '%data%' THEN 0
                 WHEN lower(sheet_name) LIKE '%report%' THEN 1
                 WHEN lower(sheet_name) LIKE '%emission%' THEN 2
                 WHEN lower(sheet_name) LIKE '%detail%' THEN 3 ELSE 4 END AS pr
  FROM c)
SELECT file_path, sheet_idx, sheet_name FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY pr, sheet_idx) AS rn FROM p)
WHERE rn = 1
"""
