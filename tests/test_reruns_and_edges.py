"""Reruns, long chains and odd values that the stored tables do not hold."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import neighbours, publication, sheets
from fleetlens.plans import ingest, tables
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA
from fleetlens.streaming.operator_totals import TOTALS_COLUMNS, apply_batch
from tests.conftest import data_dir


def _file_keys(spark, keys):
    """Files in order, each with its keys; a key may be marked as free."""
    rows = [((dt.datetime(2024, 1, 1), f"f{i:04d}"), str(key), free)
            for i, held in enumerate(keys) for key, free in held]
    return spark.createDataFrame(rows, f"_order {ingest.ORDER_TYPE}, _key string, _free boolean")


def _accepted_in_order(keys):
    held, accepted = set(), []
    for mine in keys:
        accepted.append(all(free or key not in held for key, free in mine))
        held.update(key for key, _ in mine if accepted[-1])
    return accepted


def test_a_long_chain_of_conflicts_settles_in_few_rounds(spark, monkeypatch):
    # File i shares one key with file i + 1: every second file is accepted.
    keys = [[(i, False), (i + 1, False)] for i in range(200)]
    rounds, keep = [], ingest.materialize
    monkeypatch.setattr(ingest, "materialize", lambda df: rounds.append(1) or keep(df))
    got = ingest.resolve_conflicts(_file_keys(spark, keys)).orderBy("_order").collect()
    assert [r.accepted for r in got] == [True, False] * 100
    # One table before the rounds, three in each.
    assert len(rounds) <= 1 + 3 * 2


def test_conflicts_equal_deciding_file_by_file(spark):
    draw = np.random.default_rng(8)
    keys = [[(int(k), bool(draw.random() < 0.2)) for k in np.unique(draw.integers(0, 60, 2))]
            for _ in range(80)]
    want = _accepted_in_order(keys)
    for block in (1, 25, 10_000):
        got = ingest.resolve_conflicts(_file_keys(spark, keys), block).orderBy("_order").collect()
        assert [r.accepted for r in got] == want


def test_a_null_id_in_an_id_column_stays_null(spark):
    rows = spark.createDataFrame(
        [("a", 1, ["Truck", None, "2024", "1", "2"], ["entity_name", "entity_id", "year", "co2", "km"]),
         ("a", 2, ["Truck", "t-1", "2024", "1", "2"], ["entity_name", "entity_id", "year", "co2", "km"]),
         ("b", 1, ["Truck", "x", "2024", "1", "2"], ["entity_name", "operator_id", "year", "co2", "km"])],
        "file_path string, row_idx long, cells array<string>, kept array<string>")
    got = sheets.conform(rows)
    named = spark.range(1).select(sheets.entity_key(F.lit("Truck"))).first()[0]
    assert [r.entity_id for r in got.collect()] == [None, "t-1", named]
    assert got.where(sheets.complete(got)).count() == 2


def test_a_second_run_loads_nothing_again(spark, scratch):
    out, root = os.path.join(scratch, uuid.uuid4().hex), data_dir("sf0.001")
    first = {r.file_path: r.status for r in ingest.ingest_reports(spark, root, out).collect()}
    loaded = spark.read.parquet(f"{out}/entity_year").count()
    second = {r.file_path: r.status for r in ingest.ingest_reports(spark, root, out).collect()}
    assert loaded > 0 and spark.read.parquet(f"{out}/entity_year").count() == loaded
    assert {second[f] for f, status in first.items() if status == "success"} == {"skipped"}


def test_totals_of_a_year_that_loses_its_last_row(spark, scratch):
    def row(km, day):
        at = dt.datetime(2025, 1, day)
        return ("e1", 2020, "op", "bulk", 1.0, 1, 5.0, 2.0, km, None, None, at, at)

    state, totals = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    for rows, n in (([row(10.0, 1)], 1), ([row(0.0, 2)], 0)):
        apply_batch(spark, spark.createDataFrame(rows, ENTITY_YEAR_SCHEMA), state, totals)
        found = spark.read.parquet(totals).where("operator_id is not null")
        assert found.select(*TOTALS_COLUMNS).count() == n


def test_small_batches_leave_few_state_files(spark, scratch):
    # Made-up vehicles in two years, restated once.
    state, totals = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    for day in (1, 2):
        at = dt.datetime(2025, 1, day)
        rows = [(f"e{i}", 2020 + i % 2, "op", "bulk", 1.0, 1, 5.0, 2.0, float(day), None, None, at, at)
                for i in range(200)]
        apply_batch(spark, spark.createDataFrame(rows, ENTITY_YEAR_SCHEMA), state, totals)
    kept = spark.read.parquet(state)
    assert kept.count() == 200 and kept.where("km = 2").count() == 200
    assert len(kept.inputFiles()) == 2


def test_reports_keep_every_text(spark, scratch):
    # Made-up operator names with everything that CSV has to protect.
    odd = [" Op A ", "", None, 'say "x"', "two\nlines", "a,b", "back\\slash", "\r\nend"]
    rows = [(f"e{i}", 2020 + i % 2, name, "bulk", 1.5, None, 0.0, 1, 2)
            for i, name in enumerate(odd)]
    frame = spark.createDataFrame(rows, "entity_id string, year int, operator_id string, "
                                        "type string, co2_per_km double, percentile_co2 double, "
                                        "zscore_co2 double, rank_in_type int, rank_global int")
    back = tables.write_reports(frame, os.path.join(scratch, uuid.uuid4().hex))
    assert sorted(map(tuple, back.collect())) == rows


def test_snapshot_names_that_differ_in_case():
    class Layout:
        kept = [0, 1, 2, 3]

        def name(self, i):
            return ["Fuel | Total", "Fuel | TOTAL", "Fuel | total (2)", "CO2"][i]

    names = publication.table_names(Layout())
    assert len({n.lower() for n in names.values()}) == 4
    assert names[0] == "Fuel | Total" and names[2] == "Fuel | total (2)" and names[3] == "CO2"


@pytest.mark.parametrize("dims", [1, 8])
def test_neighbours_of_outliers_and_in_many_dimensions(spark, dims):
    draw = np.random.default_rng(2)
    points = draw.uniform(0, 1, (40, dims)).round(3)
    points[0] = 15_000
    names = [f"x{i}" for i in range(dims)]
    df = spark.createDataFrame([("g", f"p{i:02d}", *map(float, p)) for i, p in enumerate(points)],
                               ["grp", "id", *names])
    got: dict = {}
    for r in neighbours.nearest(df, ["grp"], names, "id", 3).collect():
        got.setdefault(r.id, {})[r.peer_rank] = r.peer_id
    for i, p in enumerate(points):
        far = np.sqrt(((points - p) ** 2).sum(axis=1))
        want = [j for _, j in sorted((far[j], j) for j in range(len(points)) if j != i)[:3]]
        assert [got[f"p{i:02d}"][k] for k in (1, 2, 3)] == [f"p{j:02d}" for j in want]
