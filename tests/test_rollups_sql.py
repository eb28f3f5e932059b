"""Operator rollups and leaderboards against their DuckDB statements."""

from __future__ import annotations

import pytest

from fleetlens.plans import rollups as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (R.operator_year, R.OPERATOR_YEAR_SQL),
    (R.fleet_composition, R.FLEET_COMPOSITION_SQL),
    (R.operator_vs_fleet, R.OPERATOR_VS_FLEET_SQL),
    (R.entity_leaderboard, R.ENTITY_LEADERBOARD_SQL),
    (R.operator_leaderboard, R.OPERATOR_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_dir(scale)
    got = job(spark, root).collect()
    want = duck_for(root).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-12)
