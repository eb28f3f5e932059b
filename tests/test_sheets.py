"""Workbook handling and batch ingestion on small hand-made sheets."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import WHITESPACE, decimal_number, decimal_numbers
from fleetlens.operators import sheets
from fleetlens.plans import ingest
from fleetlens.sources.tables import (ENTITY_YEAR_SCHEMA, REPORT_FILES_SCHEMA, SHEET_ROWS_SCHEMA,
                                      UPLOAD_LOG_SCHEMA)

HEADER = ["Entity Name", "Operator", "Vehicle_Type", "Gross_Mass", "Age", "Reporting_Year",
          "Fuel_kL", "CO2_Tonnes", "Distance_km"]


def _row(name, year, co2="100", km="1000", vtype="Tanker ", op=" C-1 "):
    return [name, op, vtype, "30", "5", str(year), "10", co2, km]


def _file(path, rows, header=HEADER, titles=(), sheet="Data"):
    out, i = [], 0
    for t in titles:
        out.append((path, 0, sheet, i, [t] + [None] * (len(header) - 1)))
        i += 1
    out.append((path, 0, sheet, i, list(header)))
    for r in rows:
        i += 1
        out.append((path, 0, sheet, i, r))
    return out


def _batch(spark, files, sheet_rows, ledger=(), stored=()):
    # Made-up landing manifest, ledger and panel for the test.
    t0 = dt.datetime(2024, 1, 1)
    rf = spark.createDataFrame(
        [(p, p.split("/")[-1], t0 + dt.timedelta(hours=i), size, sha)
         for i, (p, size, sha) in enumerate(files)], REPORT_FILES_SCHEMA)
    sr = spark.createDataFrame(sheet_rows, SHEET_ROWS_SCHEMA)
    ul = spark.createDataFrame(list(ledger), UPLOAD_LOG_SCHEMA)
    ey = spark.createDataFrame(list(stored), ENTITY_YEAR_SCHEMA)
    return ingest.plan_batch(rf, sr, ul, ey)


def test_lenient_numbers(spark):
    texts = ["1,234", " 12 ", "1e3", "1d", "NaN", "-", "inf", "1e999", ".5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_number("t").alias("v")).collect()]
    assert got == [None, 12.0, 1000.0, None, None, None, None, None, 0.5, None]


def test_numbers_with_any_white_space_around(spark):
    texts = [f"{c}{c} -1.5e1{c}" for c in WHITESPACE] + ["1 2", "1\n2", "\n", " \u200b7", "7\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    want = [-15.0] * len(WHITESPACE) + [None, None, None, None, 7.0]
    assert [r.v for r in df.select(decimal_number("t").alias("v")).collect()] == want
    assert [r.v[0] for r in df.select(decimal_numbers(F.array("t")).alias("v")).collect()] == want
    # The plan does not strip each text before it is matched.
    assert "trim" not in df.select(decimal_number("t"))._jdf.queryExecution().toString()


def test_canonical_names_and_keys(spark):
    df = spark.createDataFrame([("Company Name",), ("FUEL_KL",), ("Fuel Consumption",),
                                (" Truck Type ",), (None,)], "h string")
    got = [r.c for r in df.select(sheets.canonical_name(F.col("h")).alias("c")).collect()]
    assert got == ["entity_name", "fuel", "fuel_consumption", "type", None]
    names = spark.createDataFrame([("Entity_0000",), ("Entity_0001",)], "n string")
    keys = [r.k for r in names.select(sheets.entity_key(F.col("n")).alias("k")).collect()]
    assert keys == ["63e44b58dc0e", "7629dbac44c2"]


def test_sheet_priority_beats_order(spark):
    rows = [("f.xlsx", 0, "Emission report", 0, ["a"]), ("f.xlsx", 1, "Metadata", 0, ["b"]),
            ("g.xlsx", 0, "Cover", 0, ["a"]), ("g.xlsx", 1, "Sheet1", 0, ["b"])]
    sr = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    got = {r.file_path: r.sheet_name for r in
           sheets.select_sheets(sheets.sheet_catalog(sr)).collect()}
    assert got == {"f.xlsx": "Metadata", "g.xlsx": "Cover"}


def test_batch_scenarios(spark):
    good = _file("a/good.xlsx", [_row("V1", 2024), _row("V2", 2024), _row("V3", 2024, co2="")],
                 titles=["Fleet report", "Operator C-1"])
    copy = [("a/copy.xlsx",) + r[1:] for r in good]
    no_km = _file("a/nokm.xlsx", [r[:8] for r in [_row("V4", 2024)]], header=HEADER[:8])
    dup = _file("a/dup.xlsx", [_row("V5", 2024), _row("V5", 2024)])
    chain_a = _file("a/chain_a.xlsx", [_row("W1", 2024)])
    chain_b = _file("a/chain_b.xlsx", [_row("W1", 2024), _row("W2", 2024)])
    chain_c = _file("a/chain_c.xlsx", [_row("W2", 2024)])
    frac = _file("a/frac.xlsx", [_row("V6", "2024.5")])
    stored_clash = _file("a/stored.xlsx", [_row("V7", 2023)])
    blank_type = _file("a/blank.xlsx", [_row("V8", 2024, vtype="  ")])
    files = [("a/good.xlsx", 10, "h1"), ("a/copy.xlsx", 10, "h1"), ("a/nokm.xlsx", 10, "h2"),
             ("a/dup.xlsx", 10, "h3"), ("a/chain_a.xlsx", 10, "h4"),
             ("a/chain_b.xlsx", 10, "h5"), ("a/chain_c.xlsx", 10, "h6"),
             ("a/frac.xlsx", 10, "h7"), ("a/stored.xlsx", 10, "h8"),
             ("a/missing.xlsx", 10, "h9"), ("a/empty.xlsx", 0, "h0"),
             ("a/notes.csv", 10, "hc"), ("a/blank.xlsx", 10, "hb"), ("a/logged.xlsx", 10, "hl")]
    rows = (good + copy + no_km + dup + chain_a + chain_b + chain_c + frac + stored_clash
            + blank_type)
    ts = dt.datetime(2023, 1, 1)
    ledger = [("x", "x", "hl", 3, "success", None, ts), ("y", "y", "h9", 0, "error", "e", ts)]
    stored_key = (hashlib.md5(b"V7").hexdigest()[:12], 2023,
                  None, None, None, None, None, None, None, None, None, ts, ts)
    plan = _batch(spark, files, rows, ledger, [stored_key])
    got = {r.file_path: (r.status, r.rows_parsed, r.rows_ingested)
           for r in plan["results"].collect()}
    assert got["a/good.xlsx"] == ("success", 3, 2)
    assert got["a/copy.xlsx"][0] == "skipped"
    assert got["a/nokm.xlsx"][0] == "validation_failed"
    assert got["a/dup.xlsx"][0] == "error"
    assert got["a/chain_a.xlsx"][0] == "success"
    assert got["a/chain_b.xlsx"][0] == "error"
    assert got["a/chain_c.xlsx"][0] == "success"
    assert got["a/frac.xlsx"][0] == "error"
    assert got["a/stored.xlsx"][0] == "error"
    assert got["a/missing.xlsx"] == ("error", 0, 0)
    assert got["a/empty.xlsx"][0] == "error"
    assert got["a/notes.csv"][0] == "error"
    assert got["a/logged.xlsx"] == ("skipped", 0, 0)
    assert got["a/blank.xlsx"][0] == "success"
    loaded = {(r.entity_id, r.year): r for r in plan["rows"].collect()}
    assert len(loaded) == 2 + 1 + 1 + 1
    blank = [r for r in loaded.values() if r.file_path == "a/blank.xlsx"][0]
    assert blank.type is None and blank.operator_id == "C-1"
    conflicts = {r.file_path: (r.accepted, r.n_conflicting_keys)
                 for r in plan["conflicts"].collect()}
    assert conflicts["a/chain_b.xlsx"] == (False, 1)
    assert conflicts["a/dup.xlsx"] == (False, 1)


def test_rerun_after_crash_loads_once(spark, scratch):
    # Made-up files: a crash between the panel write and the ledger write is
    # simulated by writing only the panel rows of a first attempt.
    rows = _file("b/one.xlsx", [_row("Z1", 2024), _row("Z2", 2024)])
    t0 = dt.datetime(2024, 1, 1)
    rf = spark.createDataFrame([("b/one.xlsx", "one.xlsx", t0, 10, "hz")], REPORT_FILES_SCHEMA)
    sr = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    ul = spark.createDataFrame([], UPLOAD_LOG_SCHEMA)
    ey = spark.createDataFrame([], ENTITY_YEAR_SCHEMA)
    panel_dir, ledger_dir = f"{scratch}/crash/entity_year", f"{scratch}/crash/upload_log"
    first = ingest.plan_batch(rf, sr, ul, ey)["rows"]
    (first.select(*[F.col(c) for c in ingest.CONFORMED],
                  F.lit(None).cast("double").alias("voluntary_a"),
                  F.lit(None).cast("double").alias("voluntary_b"),
                  F.current_timestamp().alias("created_at"),
                  F.current_timestamp().alias("updated_at"))
     .write.parquet(f"{panel_dir}/batch_id=crashed"))
    ledger_schema = T.StructType(UPLOAD_LOG_SCHEMA.fields + [T.StructField("batch_id", T.StringType())])
    spark.createDataFrame([], ledger_schema).write.parquet(ledger_dir)
    results = ingest.run_batch(spark, rf, sr, ul, ey, panel_dir, ledger_dir)
    assert [r.status for r in results.collect()] == ["success"]
    visible = ingest.committed_panel(spark, ey, panel_dir, ledger_dir)
    assert visible.count() == 2
    ledger = spark.read.parquet(ledger_dir).select(*[f.name for f in UPLOAD_LOG_SCHEMA.fields])
    again = ingest.run_batch(spark, rf, sr, ul.unionByName(ledger),
                             visible, panel_dir, ledger_dir)
    assert [r.status for r in again.collect()] == ["skipped"]
    assert ingest.committed_panel(spark, ey, panel_dir, ledger_dir).count() == 2
