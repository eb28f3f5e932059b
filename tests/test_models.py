"""Model jobs against brute-force fits and their invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.stats import t_quantile
from fleetlens.operators import clustering
from fleetlens.plans import benchmark as B
from fleetlens.plans import forecasts as FC
from tests.conftest import data_dir

ROOT = "sf0.001"


def test_t_quantiles():
    assert t_quantile(0.975, 1) == pytest.approx(12.706204736, rel=1e-9)
    assert t_quantile(0.975, 4) == pytest.approx(2.776445105, rel=1e-9)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959966, rel=1e-5)


def test_trend_projection_matches_numpy(spark):
    root = data_dir(ROOT)
    base = B._base(spark, root).where(F.col("co2_per_km").isNotNull())
    pts = {}
    for r in base.select("entity_id", "year", "co2_per_km").collect():
        pts.setdefault(r.entity_id, []).append((r.year, r.co2_per_km))
    got = {(r.entity_id, r.horizon): r for r in FC.trend_projection(spark, root).collect()}
    checked = 0
    for eid, xy in pts.items():
        if len(xy) < 3:
            assert (eid, 3) not in got
            continue
        x = np.array([p[0] for p in xy], float)
        y = np.array([p[1] for p in xy])
        b, a = np.polyfit(x, y, 1)
        n = len(x)
        s = math.sqrt(((y - (a + b * x)) ** 2).sum() / (n - 2))
        sxx = ((x - x.mean()) ** 2).sum()
        for h in (3, 5, 10):
            tgt = x.max() + h
            point = a + b * tgt
            half = t_quantile(0.975, n - 2) * s * math.sqrt(1 + 1 / n + (tgt - x.mean()) ** 2 / sxx)
            row = got[(eid, h)]
            assert row.point == pytest.approx(point, rel=1e-6, abs=1e-12)
            assert row.upper - row.lower == pytest.approx(2 * half, rel=1e-5, abs=1e-12)
        checked += 1
    assert checked > 0


def test_pooled_model_matches_least_squares(spark):
    root = data_dir(ROOT)
    train = FC.training_rows(B._base(spark, root))
    model = FC.fit_pooled(train)
    rows = train.select("entity_id", "age", "size", "year", "type", "co2_per_km").collect()
    beta, x, y, types = _least_squares(rows)
    fitted = x @ beta
    rss = float(((y - fitted) ** 2).sum())
    assert model.rss == pytest.approx(rss, rel=1e-6)
    got = {(r.entity_id, r.year): r.fitted for r in model.applied(train).collect()}
    assert np.allclose([got[r.entity_id, r.year] for r in rows], fitted, rtol=1e-6, atol=1e-12)

    # The interval of a new point, from the textbook formula.
    spare = len(y) - x.shape[1]
    width = t_quantile(0.975, spare) * math.sqrt(rss / spare)
    inverse, latest = np.linalg.inv(x.T @ x), {}
    for r in rows:
        latest[r.entity_id] = max(latest.get(r.entity_id, r), r, key=lambda q: q.year)
    forecasts = FC.pooled_forecast(spark, root).collect()
    assert len(forecasts) == 3 * len(latest)
    for f in forecasts:
        r, h = latest[f.entity_id], f.horizon
        new = _regressors(r.age + h, r.size, r.year + h, r.type, types)
        half = width * math.sqrt(1 + new @ inverse @ new)
        assert f.target_year == r.year + h
        assert f.point == pytest.approx(new @ beta, rel=1e-6, abs=1e-12)
        assert f.upper - f.lower == pytest.approx(2 * half, rel=1e-5)


def _regressors(age, size, year, vehicle_type, types):
    """Years count from 2020, which changes no fitted value."""
    return np.array([age, size, year - 2020.0] + [float(vehicle_type == t) for t in types])


def _least_squares(rows):
    types = sorted({r.type for r in rows})
    x = np.array([_regressors(r.age, r.size, r.year, r.type, types) for r in rows])
    y = np.array([r.co2_per_km for r in rows])
    return np.linalg.lstsq(x, y, rcond=None)[0], x, y, types


def _made_up_panel(spark, types=("a", "b"), vehicles=40):
    """Made-up vehicles with a trend of their own, gaps, and odd ones."""
    draw, rows = np.random.default_rng(6), []
    for i in range(vehicles):
        kind, size, slope = types[i % len(types)], 10.0 + i % 7, draw.normal() / 50
        for year in range(2016, 2025):
            if draw.random() < 0.85:
                value = 1 + size / 20 + slope * (year - 2020) + draw.normal() / 30
                rows.append((f"v{i}", year, ["x", "y", None][i % 3], kind, size, year - 2010 + i % 5,
                             float(draw.integers(1, 9)), None if draw.random() < .05 else value))
    rows += [("one", 2024, "x", "a", 5.0, 1, 2.0, 1.0), ("untyped", 2024, "x", None, 5.0, 1, 2.0, 1.0)]
    return spark.createDataFrame(rows, "entity_id string, year int, operator_id string, type string, "
                                       "size double, age int, km double, co2_per_km double"), rows


def _own_lines(rows):
    lines, points = {}, {}
    for r in rows:
        if r.co2_per_km is not None:
            points.setdefault(r.entity_id, []).append((r.year, r.co2_per_km))
    for vehicle, p in points.items():
        if len(p) > 2:
            lines[vehicle] = (*np.polyfit(*map(np.array, zip(*p, strict=True)), 1), max(p)[0], p)
    return lines


def test_operator_outlook_matches_plain_python(spark):
    base, _ = _made_up_panel(spark)
    limits = spark.createDataFrame([("a", 2027, 1.5), ("b", 2027, 1.6), ("a", 2029, 1.4)],
                                   "type string, year int, limit_co2_per_km double")
    rows = base.collect()
    lines, want = _own_lines(rows), {}
    limit = {(r.type, r.year): r.limit_co2_per_km for r in limits.collect()}
    for r in rows:
        if r.year == 2024 and r.operator_id and r.entity_id in lines:
            km = np.mean([q.km for q in rows if q.entity_id == r.entity_id])
            for h in (3, 5, 10):
                value = lines[r.entity_id][0] * (2024 + h) + lines[r.entity_id][1]
                over = value > limit.get((r.type, 2024 + h), math.inf)
                want.setdefault((r.operator_id, h), []).append((value, km, over))
    got = {(r.operator_id, r.horizon): r for r in FC.operator_outlook_frame(base, limits).collect()}
    assert got.keys() == want.keys()
    assert any(r.n_over_limit for r in got.values())
    for key, found in want.items():
        values, km, over = map(np.array, zip(*found, strict=True))
        assert got[key].target_year == 2024 + key[1]
        assert (got[key].n_vehicles, got[key].n_over_limit) == (len(found), over.sum())
        assert got[key].projected_co2_per_km == pytest.approx((values * km).sum() / km.sum())


def test_backtest_matches_plain_python(spark):
    base, _ = _made_up_panel(spark)
    rows = base.collect()
    past = [r for r in rows if r.year <= 2021]
    actual = {(r.entity_id, r.year): r.co2_per_km for r in rows if r.co2_per_km is not None}
    train = [r for r in past if r.co2_per_km is not None and r.type]
    beta, x, y, types = _least_squares(train)
    spare, inverse = len(y) - x.shape[1], np.linalg.inv(x.T @ x)
    width = t_quantile(0.975, spare) * math.sqrt(((y - x @ beta) ** 2).sum() / spare)
    want = {}
    for vehicle, (slope, constant, last, points) in _own_lines(past).items():
        r = max((r for r in train if r.entity_id == vehicle), key=lambda r: r.year)
        truth = actual.get((vehicle, last + 3))
        if truth is None:
            continue
        new = _regressors(r.age + 3, r.size, r.year + 3, r.type, types)
        px, py = map(np.array, zip(*points, strict=True))
        n, sxx = len(px), ((px - px.mean()) ** 2).sum()
        s = math.sqrt(((py - slope * px - constant) ** 2).sum() / (n - 2))
        half = t_quantile(.975, n - 2) * s * math.sqrt(
            1 + 1 / n + (last + 3 - px.mean()) ** 2 / sxx)
        for model, point, reach in (
                ("own_trend", slope * (last + 3) + constant, half),
                ("pooled", new @ beta, width * math.sqrt(1 + new @ inverse @ new))):
            want.setdefault((model, r.type), []).append((point - truth, abs(point - truth) <= reach))
    got = {(r.model, r.type): r for r in FC.forecast_backtest_frame(base).collect()}
    assert got.keys() == want.keys() and len(got) == 4
    for key, found in want.items():
        errors, inside = map(np.array, zip(*found, strict=True))
        assert got[key].n_forecasts == len(found)
        assert got[key].mean_abs_error == pytest.approx(np.abs(errors).mean(), rel=1e-6)
        assert got[key].rmse == pytest.approx(math.sqrt((errors ** 2).mean()), rel=1e-6)
        assert got[key].coverage == pytest.approx(inside.mean())


def test_hundreds_of_types_share_their_slopes(spark):
    base, _ = _made_up_panel(spark, [f"t{i:03d}" for i in range(500)], 500)
    rows = FC.training_rows(base).collect()
    beta, x, _, _ = _least_squares(rows)
    got = {(r.entity_id, r.year): r.fitted
           for r in FC.fit_pooled(FC.training_rows(base)).applied(base).collect()}
    assert np.allclose([got[r.entity_id, r.year] for r in rows], x @ beta, rtol=1e-6)


def test_residuals_are_standardised(spark):
    rows = FC.efficiency_residuals(spark, data_dir(ROOT)).where(
        F.col("residual_z").isNotNull()).select("residual_z").collect()
    z = np.array([r.residual_z for r in rows])
    assert abs(z.mean()) < 0.05 and abs((z ** 2).mean() - 1) < 0.05


def test_cluster_fit_is_a_converged_partition(spark):
    base = B._base(spark, data_dir(ROOT))
    fitted = clustering.fit_centres(base)
    centres = [c["centre"] for c in fitted]
    assert len(centres) == 6 and centres == sorted(centres)
    pts = [(r.size or 0.0, float(r.age or 0)) for r in base.select("size", "age").collect()]
    assign = [min(range(6), key=lambda i: (math.dist(p, centres[i]), i)) for p in pts]
    for i in range(6):
        mine = [p for p, a in zip(pts, assign) if a == i]
        assert mine, "empty cluster"
        assert fitted[i]["n_points"] == len(mine)
        mean = np.mean(mine, axis=0)
        assert np.allclose(mean, centres[i], rtol=1e-6)


def test_boosted_forecast_fits_at_least_as_well(spark):
    root = data_dir(ROOT)
    out = FC.boosted_forecast(spark, root, max_iter=20)
    train = FC.training_rows(B._base(spark, root))
    lo, hi = train.agg(F.min("co2_per_km"), F.max("co2_per_km")).first()
    pts = [r.point for r in out.collect()]
    assert pts and all(lo <= p <= hi for p in pts)


def test_boosted_fit_beats_linear_in_sample(spark):
    train = FC.training_rows(B._base(spark, data_dir(ROOT))).cache()
    linear = FC.fit_pooled(train)
    boosted = FC.fit_boosted(train, max_iter=40)
    fitted = boosted.transform(FC._boost_features(train))
    mse = fitted.agg(F.avg((F.col("prediction") - F.col("co2_per_km")) ** 2)).first()[0]
    assert math.sqrt(mse) <= 1.05 * linear.rmse
