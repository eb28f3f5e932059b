"""Similar operators and usage clusters against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetlens.operators import neighbours
from fleetlens.plans import forecasts as FC
from fleetlens.plans import rollups as R
from tests.conftest import data_dir


def test_similar_operators_match_all_pairs(spark):
    root = data_dir("sf0.01")
    comp = R.fleet_composition(spark, root).where(F.col("dimension") == "type").toPandas()
    vec = comp.pivot_table(index=["operator_id", "year"], columns="value", values="share",
                           fill_value=0.0)
    want = {}
    for year, block in vec.groupby(level="year"):
        ops = block.index.get_level_values("operator_id").tolist()
        m = block.to_numpy()
        norms = np.linalg.norm(m, axis=1)
        for i, op in enumerate(ops):
            sims = [(-round((m[i] @ m[j]) / (norms[i] * norms[j]), 12), ops[j])
                    for j in range(len(ops)) if j != i]
            want[(op, year)] = [o for _, o in sorted(sims)[:5]]
    got = {}
    for r in R.operator_vs_similar(spark, root).collect():
        got.setdefault((r.operator_id, r.year), []).append((r.similar_rank, r.similar_operator_id))
    got = {k: [o for _, o in sorted(v)] for k, v in got.items()}
    assert got == want


def test_grid_search_with_ties_and_odd_rows(spark):
    # Made-up points: a crowded position, a far outlier, nulls and a group of one.
    rows = [("g", f"a{i}", 1.0, 1.0) for i in range(8)] + [
        ("g", "b", 1.5, 1.0), ("g", "c", 9.0, 9.0), ("g", "d", None, 1.0),
        ("h", "solo", 0.0, 0.0), (None, "e", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "grp string, id string, x double, y double")
    got = {(r.id, r.peer_rank): (r.peer_id, r.distance)
           for r in neighbours.nearest(df, ["grp"], ["x", "y"], "id", 3).collect()}
    pts = pd.DataFrame([r for r in rows if r[0] == "g" and r[2] is not None],
                       columns=["grp", "id", "x", "y"])
    for _, q in pts.iterrows():
        d = np.hypot(pts.x - q.x, pts.y - q.y)
        cand = sorted((dist, pid) for dist, pid in zip(d, pts.id) if pid != q.id)[:3]
        for rank, (dist, pid) in enumerate(cand, start=1):
            assert got[(q.id, rank)] == (pid, dist)
    assert not any(k[0] in ("solo", "e", "d") for k in got)


def test_dense_and_thin_places_match_all_pairs(spark):
    # Made-up points: one place a million times denser than the rest, and a group
    # whose points lie on a line.
    draw = np.random.default_rng(4)
    dense = draw.normal(size=(300, 2)) * 1e-6 + 3
    thin = draw.uniform(-1000, 1000, size=(200, 2))
    line = np.column_stack([np.arange(60) % 40, np.zeros(60)])
    rows = [("a", i, *map(float, p)) for i, p in enumerate([*dense, *thin])] + [
        ("b", i, *map(float, p)) for i, p in enumerate(line)]
    df = spark.createDataFrame(rows, "grp string, id int, x double, y double")
    got = {}
    for r in neighbours.nearest(df, ["grp"], ["x", "y"], "id", 4).collect():
        got.setdefault((r.grp, r.id), {})[r.peer_rank] = (r.distance, r.peer_id)
    for grp, pts in (("a", np.array([r[2:] for r in rows if r[0] == "a"])), ("b", line)):
        for i, p in enumerate(pts):
            d = np.sqrt(((pts - p) ** 2).sum(axis=1))
            want = sorted((float(x), j) for j, x in enumerate(d) if j != i)[:4]
            assert [got[(grp, i)][rank] for rank in (1, 2, 3, 4)] == want


def test_all_ties_at_the_limit_are_found(spark):
    # Made-up points on a circle around one: all as near as the last one wanted.
    rows = [("g", 0, 0.0, 0.0)] + [("g", i, x, y) for i, (x, y) in enumerate(
        [(3.0, 4.0), (4.0, 3.0), (-3.0, 4.0), (5.0, 0.0), (0.0, -5.0), (-5.0, 0.0), (4.0, -3.0)], 1)]
    df = spark.createDataFrame(rows, "grp string, id int, x double, y double")
    near = neighbours.near_points(df, ["grp"], ["x", "y"], "id", 2).where("id = 0").first().near
    assert [(x.square, x.peer_id) for x in near] == [(25.0, i) for i in range(1, 8)]


def test_usage_clusters_are_converged(spark):
    root = data_dir("sf0.001")
    out = FC.usage_clusters(spark, root).toPandas()
    base = FC._base(spark, root)
    usage = base.groupBy("entity_id").agg(F.avg("km").alias("kmpy"))
    pts = (base.where(F.col("size").isNotNull() & F.col("age").isNotNull())
           .join(usage, "entity_id").select("entity_id", "year", "size", "age", "kmpy")
           .toPandas())
    x = pts[["size", "age", "kmpy"]].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    lab = pts.merge(out, on=["entity_id", "year"])["cluster"].to_numpy()
    assert sorted(set(lab)) == list(range(6))
    means = np.array([z[lab == c].mean(axis=0) for c in range(6)])
    d = np.linalg.norm(z[:, None, :] - means[None, :, :], axis=2)
    assert (d[np.arange(len(z)), lab] <= d.min(axis=1) + 1e-6).all()
