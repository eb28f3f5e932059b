"""Sketch-based estimates stay within their stated bounds of the exact values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleetlens.plans import benchmark as B
from fleetlens.plans import summaries as S
from fleetlens.plans.common import load
from tests.conftest import data_dir


def test_distinct_vehicle_estimates(spark):
    root = data_dir("sf0.01")
    ey = load(spark, root, "entity_year")
    exact = {(r.year, r.operator_id): r.n for r in ey.groupBy("year", "operator_id").agg(
        F.countDistinct("entity_id").alias("n")).collect()}
    est = {(r.year, r.operator_id): r.est_vehicles
           for r in S.approx_distinct_entities(spark, root).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_median_estimates_lie_near_the_middle_rank(spark):
    root = data_dir("sf0.01")
    base = B._base(spark, root).where(F.col("co2_per_km").isNotNull()).toPandas()
    got = {(r.type, r.year): r for r in S.approx_median_intensity(spark, root).collect()}
    for (t, y), grp in base.groupby(["type", "year"], dropna=False):
        key = (None if isinstance(t, float) else t, y)
        row = got[key]
        values = np.sort(grp.co2_per_km.to_numpy())
        n = len(values)
        assert row.n == n
        ranks = np.where(values == row.median_co2_per_km)[0] + 1
        assert len(ranks) > 0
        slack = max(1.0, 0.01 * n)
        assert any(abs(r - n / 2) <= slack for r in ranks)


def test_approximate_size_bands_agree_with_exact(spark):
    root = data_dir("sf0.01")
    exact = {(r.entity_id, r.year): (r.size, r.size_bucket)
             for r in B.size_bucket(spark, root).collect()}
    approx = {(r.entity_id, r.year): r.size_bucket
              for r in B.approx_size_bucket(spark, root).collect()}
    assert approx.keys() == exact.keys()
    differ = [k for k in exact if exact[k][1] != approx[k]]
    assert len(differ) <= 0.002 * len(exact) + 3
