"""The workbook validation report against a plain-Python reading of each file."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from fleetlens.functions.aliases import HEADER_ALIASES, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from fleetlens.plans import ingest as I
from fleetlens.plans.common import load
from tests.conftest import data_dir

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LOOKUP = {a: c for c, spellings in HEADER_ALIASES.items() for a in spellings}
PRIORITY = ["data", "report", "emission", "detail"]


def _num(t):
    if t is None or not DECIMAL.match(t.strip()):
        return None
    v = float(t.strip())
    return v if math.isfinite(v) else None


def _canonical(cell):
    if cell is None:
        return None
    h = cell.strip().lower()
    return LOOKUP.get(h, h.replace(" ", "_"))


def _report(sheets):
    def prio(name):
        low = name.lower()
        return next((i for i, p in enumerate(PRIORITY) if p in low), len(PRIORITY))
    idx = min(sheets, key=lambda s: (prio(sheets[s]["name"]), s))
    rows = sorted(sheets[idx]["rows"])
    width = max(len(c) for _, c in rows)
    sample = rows[:10]
    aliases = set(LOOKUP)

    def alias_cells(c):
        return sum(1 for x in c if x is not None and x.strip().lower() in aliases)

    if alias_cells(sample[0][1]) > 0.3 * width:
        header = sample[0][0]
    else:
        filled = [r for r, c in sample if sum(1 for x in c if x not in (None, "")) > 0.5 * width]
        header = filled[0] if filled else sample[0][0]
    names = [_canonical(x) for x in dict(rows)[header]]
    data = [c for r, c in rows if r > header and any(x is not None for x in c)]
    found = []
    nulls = {}
    for pos, name in enumerate(names):
        col = [c[pos] if pos < len(c) else None for c in data]
        if name is None or all(x is None for x in col):
            continue
        found.append(name)
        if name not in nulls:
            if name in NUMERIC_COLUMNS:
                nulls[name] = sum(1 for x in col if _num(x) is None)
            else:
                nulls[name] = sum(1 for x in col if x is None)
    missing = sorted(set(REQUIRED_COLUMNS) - set(found))
    return len(data), found, missing, nulls, not missing


def test_validation_report_matches_python(spark):
    root = data_dir("odd")
    files = {r.file_path for r in I.workbook_scan(spark, root).where("accepted").collect()}
    sheets = defaultdict(dict)
    for r in load(spark, root, "sheet_rows").collect():
        if r.file_path in files:
            s = sheets[r.file_path].setdefault(r.sheet_idx, {"name": r.sheet_name, "rows": []})
            s["rows"].append((r.row_idx, list(r.cells)))
    got = {r.file_path: r for r in I.validation_report(spark, root).collect()}
    assert set(got) == set(sheets)
    for path, sh in sheets.items():
        total, found, missing, nulls, valid = _report(sh)
        r = got[path]
        assert (r.total_rows, list(r.columns_found), list(r.missing_required), r.is_valid) == \
            (total, found, missing, valid), path
        assert dict(r.null_counts) == nulls, path
