"""Summary, quality, sheet and fingerprint jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from fleetlens.plans import ingest as I
from fleetlens.plans import summaries as S
from fleetlens.plans import tables as T
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (S.distinct_entities, S.DISTINCT_ENTITIES_SQL),
    (S.years_available, S.YEARS_AVAILABLE_SQL),
    (S.top_operators, S.TOP_OPERATORS_SQL),
    (S.type_distribution, S.TYPE_DISTRIBUTION_SQL),
    (S.type_averages, S.TYPE_AVERAGES_SQL),
    (S.panel_quality_report, S.PANEL_QUALITY_REPORT_SQL),
    (S.missing_flags, S.MISSING_FLAGS_SQL),
    (I.workbook_scan, I.WORKBOOK_SCAN_SQL),
    (I.sheet_catalog, I.SHEET_CATALOG_SQL),
    (I.sheet_select, I.SHEET_SELECT_SQL),
    (T.file_fingerprint, T.FILE_FINGERPRINT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_dir(scale)
    got = job(spark, root).collect()
    want = duck_for(root).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-12)
