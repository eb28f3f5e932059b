"""Encoding and decoding single workbooks, including damaged bytes."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from fleetlens.plans.ingest import workbook_grid
from fleetlens.sources.workbooks import column_index, decode_xlsx
from tests.conftest import data_dir
from tests.xlsx import column_letters, encode_xlsx


def test_column_letters_round_trip():
    for i in (0, 25, 26, 51, 52, 701, 702, 16383):
        assert column_index(column_letters(i) + "1") == i


def test_encode_decode_keeps_texts_and_gaps():
    # Made-up sheets for the test, with gaps, empty cells and markup characters.
    sheets = [("Cover", [(0, ["Fleet <report> & notes"])]),
              ("Data", [(0, ["Entity Name", "CO2", None]), (3, ["A", "198,400", None]),
                        (4, [None, "12.5", "#DIV/0!"])])]
    rows = list(decode_xlsx("f.xlsx", encode_xlsx(sheets)))
    got = [(r[1], r[2], r[3], r[4]) for r in rows]
    assert got == [(0, "Cover", 0, ["Fleet <report> & notes"]),
                   (1, "Data", 0, ["Entity Name", "CO2", None]),
                   (1, "Data", 3, ["A", "198,400", None]),
                   (1, "Data", 4, [None, "12.5", "#DIV/0!"])]
    assert all(r[5] is None for r in rows)


def test_inline_strings_booleans_and_damage():
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    good = encode_xlsx([("S", [(0, ["x"])])])
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.namelist():
            data = src.read(item)
            if item == "xl/worksheets/sheet1.xml":
                data = (f'<worksheet xmlns="{ns}"><sheetData><row r="2">'
                        '<c r="B2" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is></c>'
                        '<c r="C2" t="b"><v>1</v></c><c r="D2" t="e"><v>#VALUE!</v></c>'
                        '</row></sheetData></worksheet>').encode()
            dst.writestr(item, data)
    rows = list(decode_xlsx("g.xlsx", buf.getvalue()))
    assert rows == [("g.xlsx", 0, "S", 1, [None, "rich", "TRUE", "#VALUE!"], None)]
    damaged = list(decode_xlsx("h.xlsx", b"PK\x03\x04 truncated"))
    assert len(damaged) == 1 and damaged[0][5] is not None and damaged[0][4] is None


def test_long_sheets_decode_in_constant_memory():
    def peak(rows):
        content = encode_xlsx([("S", [(i, ["1", "2", "shared"]) for i in range(rows)])])
        tracemalloc.start()
        assert sum(1 for _ in decode_xlsx("f.xlsx", content)) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(60_000) < 1.5 * peak(3_000)


def test_delivered_workbooks_decode_or_say_why(spark):
    root = data_dir("sf0.001")
    files = {r.file_path: r.content for r in spark.read.parquet(
        f"{root}/workbook_files.parquet").select("file_path", "content").collect()}
    found = {}
    for r in workbook_grid(spark, root).collect():
        found.setdefault(r.file_path, []).append(r)
    assert any(r.error for rows in found.values() for r in rows)
    for path, rows in found.items():
        want = [tuple(r) for r in decode_xlsx(path, bytes(files[path]))]
        assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in rows)
