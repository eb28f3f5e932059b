"""Sheets of any length: rows meet their layout in blocks, headers may lie low."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import sheets
from fleetlens.plans import ingest
from fleetlens.sources.tables import (ENTITY_YEAR_SCHEMA, REPORT_FILES_SCHEMA, SHEET_ROWS_SCHEMA,
                                      UPLOAD_LOG_SCHEMA)
from fleetlens.streaming.ingest_reports import ingest_micro_batch

HEADER = ["Company Name", "Year", "CO2", "KM"]


def _tables(spark, years: dict[str, str], first_row: int = 0, n: int = 300):
    """Made-up files of ``n`` data rows; the last row of each has the given year."""
    rows, files = [], []
    for name, year in years.items():
        rows.append((name, 0, "data", first_row, HEADER))
        rows += [(name, 0, "data", first_row + i, [f"v{i}", "2020" if i < n else year, "1", "2"])
                 for i in range(1, n + 1)]
        files.append((name, name, None, 1, name))
    return (spark.createDataFrame(rows, SHEET_ROWS_SCHEMA),
            spark.createDataFrame(files, REPORT_FILES_SCHEMA))


def test_one_long_sheet_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(sheets, "BLOCK_ROWS", 20)
    sheet_rows, files = _tables(spark, {"a.xlsx": "2021"})
    layout, rows = sheets.layout_and_rows(sheet_rows, files)
    joined = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in joined}
    try:
        for k, v in joined.items():
            spark.conf.set(k, v)
        got = sheets.data_rows(rows, layout, "kept").groupBy(
            F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in got) == 300
    assert max(r["count"] for r in got) < 300


def test_low_headers_and_years_with_fractions(spark):
    """The header lies below the rows that are looked at first."""
    sheet_rows, files = _tables(spark, {"a.xlsx": "2021", "b.xlsx": "2021.5"}, first_row=70)
    layout, rows = sheets.layout_and_rows(sheet_rows, files)
    got = {r.file_path: (r.header_row_idx, r.total_rows, r.is_valid, r.whole_years)
           for r in layout.collect()}
    assert got == {"a.xlsx": (70, 300, True, True), "b.xlsx": (70, 300, True, False)}
    loaded = ingest.conformed_rows(layout, rows).groupBy("file_path").count().collect()
    assert [tuple(r) for r in loaded] == [("a.xlsx", 300)]


def test_micro_batch_plans_with_its_own_rows(spark, tmp_path, monkeypatch):
    sheet_rows, files = _tables(spark, {"a.xlsx": "2021", "b.xlsx": "2021"}, n=3)
    files = files.withColumn("received_at", F.current_timestamp())
    seen, plan = [], ingest.plan_batch

    def spy(batch, rows, *others):
        seen.extend(r.file_path for r in rows.select("file_path").distinct().collect())
        return plan(batch, rows, *others)

    monkeypatch.setattr(ingest, "plan_batch", spy)
    ingest_micro_batch(spark, files.where("file_path = 'b.xlsx'"), 0, sheet_rows,
                       spark.createDataFrame([], UPLOAD_LOG_SCHEMA),
                       spark.createDataFrame([], ENTITY_YEAR_SCHEMA), str(tmp_path))
    assert seen == ["b.xlsx"]
    got = spark.read.parquet(f"{tmp_path}/results").collect()
    assert [(r.file_path, r.status, r.rows_ingested) for r in got] == [("b.xlsx", "success", 3)]
