"""Peer analytics jobs against their DuckDB statements on the stored tables."""

from __future__ import annotations

import pytest

from fleetlens.plans import benchmark as B
from fleetlens.plans import forecasts as FC
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (B.dedupe_entity_year, B.DEDUPE_ENTITY_YEAR_SQL),
    (B.sanity_filter, B.SANITY_FILTER_SQL),
    (B.intensity_metrics, B.INTENSITY_METRICS_SQL),
    (B.size_bucket, B.SIZE_BUCKET_SQL),
    (B.age_bucket, B.AGE_BUCKET_SQL),
    (B.lag_intensity, B.LAG_INTENSITY_SQL),
    (B.km_per_year, B.KM_PER_YEAR_SQL),
    (B.cluster_assign, B.CLUSTER_ASSIGN_SQL),
    (B.peer_percentile, B.PEER_PERCENTILE_SQL),
    (B.peer_zscore, B.PEER_ZSCORE_SQL),
    (B.rank_in_type, B.RANK_IN_TYPE_SQL),
    (B.rank_global, B.RANK_GLOBAL_SQL),
    (B.peer_group_label, B.PEER_GROUP_LABEL_SQL),
    (B.previous_year, B.PREVIOUS_YEAR_SQL),
    (B.rolling_mean_3y, B.ROLLING_MEAN_3Y_SQL),
    (B.entity_trend, B.ENTITY_TREND_SQL),
    (B.self_anomaly, B.SELF_ANOMALY_SQL),
    (B.peer_anomaly, B.PEER_ANOMALY_SQL),
    (B.nearest_peers, B.NEAREST_PEERS_SQL),
    (B.peer_fallback, B.PEER_FALLBACK_SQL),
    (B.cluster_benchmark, B.CLUSTER_BENCHMARK_SQL),
    (FC.threshold_crossing, FC.THRESHOLD_CROSSING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_dir(scale)
    got = job(spark, root).collect()
    want = duck_for(root).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-7, abs_tol=1e-9)
