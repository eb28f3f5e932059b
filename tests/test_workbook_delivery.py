"""Workbook deliveries loaded from bytes with the sender's instructions, panel
rebuilds and reconciliation."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from fleetlens.plans import ingest
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA, UPLOAD_LOG_SCHEMA
from tests.conftest import data_dir
from tests.xlsx import encode_xlsx

HEADER = ["Entity Name", "Year", "CO2", "km"]
FILES = ("file_path string, received_at timestamp, content binary, sheet_name string, "
         "skip_rows int, header_row int, skip_duplicates boolean")


def book(*sheets):
    """A made-up workbook: each sheet is its name, rows above the header, vehicles."""
    return encode_xlsx([(name, list(enumerate(
        [*above, HEADER, *[[v, "2025", "1.5", "100"] for v in vehicles]])))
        for name, above, vehicles in sheets])


def test_instructions_copies_and_reruns(spark, scratch):
    two = book(("North", [], ["a", "b"]), ("South", [], ["c"]))
    titled = book(("Data", [HEADER, ["x", "2025", "9", "9"]], ["d"]))
    cases = [  # content, sheet, skipped rows, header row, skip duplicates; status, vehicles
        (two, "North", None, None, None, "success", 2),
        (two, "South", None, None, None, None, 0),
        (two, "South", None, None, False, "success", 1),
        (two, "North", None, None, False, "error", 0),
        (two, "north", None, None, False, "error", 0),
        (titled, None, 2, None, None, "success", 1),
        (titled, None, 1, 1, None, None, 0),
        (book(("Data", [["t"], ["t"]], ["e"])), None, 1, 1, None, "success", 1),
        (book(("Data", [], ["f"])), None, None, 7, None, "validation_failed", 0),
        (book(("Data", [], ["g"]))[:-40], None, None, None, None, "error", 0),
        (None, None, None, None, None, "error", 0),
    ]
    rows = [(f"in/{i:02d}.xlsx", dt.datetime(2026, 1, 1 + i), *case[:5])
            for i, case in enumerate(cases)]
    files = spark.createDataFrame(rows, FILES)
    ledger = spark.createDataFrame([], UPLOAD_LOG_SCHEMA)
    stored = spark.createDataFrame([], ENTITY_YEAR_SCHEMA)
    out = os.path.join(scratch, uuid.uuid4().hex)
    got = ingest.load_workbooks(spark, files, ledger, stored, out).collect()
    status = {r.filepath: r.status for r in spark.read.parquet(f"{out}/upload_log").collect()}
    for (path, *_), case in zip(rows, cases, strict=True):
        assert (status.get(path), sum(r.file_path == path for r in got)) == case[5:], path
    assert spark.read.parquet(f"{out}/entity_year").count() == len(got) == 5
    assert ingest.load_workbooks(spark, files, ledger, stored, out).isEmpty()


def test_rebuild_and_reconciliation(spark):
    root = data_dir("sf0.001")
    rebuilt = ingest.panel_rebuild(spark, root).collect()
    keys = {(r.entity_id, r.year) for r in rebuilt}
    assert len(keys) == len(rebuilt) > 0
    stored = spark.read.parquet(f"{root}/entity_year.parquet").select("entity_id", "year").collect()
    reported: dict = {}
    conformed = ingest.conform_records(spark, root).where(
        "entity_id is not null and year is not null and co2 is not null and km is not null")
    for r in conformed.collect():
        reported.setdefault((r.entity_id, r.year), set()).add(r.file_path)
    assert keys <= set(reported)
    found = {(r.entity_id, r.year): r for r in ingest.panel_reconciliation(spark, root).collect()}
    assert set(found) == set(reported) | {tuple(r) for r in stored}
    for key, r in found.items():
        assert r.n_files == len(reported.get(key, ()))
        assert r.n_files and r.n_stored or r.co2_gap is None
    assert sum(r.n_stored for r in found.values()) == len(stored)
