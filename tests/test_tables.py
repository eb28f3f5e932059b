"""Table-writing jobs: merges, quarantine, partition refresh and CSV reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import tables as TB
from fleetlens.plans.benchmark import peer_benchmark
from fleetlens.plans.common import load
from fleetlens.plans.ingest import panel_rebuild
from fleetlens.plans.summaries import quarantine_impossible
from fleetlens.sources.tables import ENTITY_YEAR_SCHEMA, empty_table, replace_table
from tests.conftest import data_dir


def _panel_rows(spark):
    t = dt.datetime
    # Made-up panel rows: a restated key, an exact repeat, a late insert and
    # impossible values.
    rows = [
        ("a", 2020, "op", "tanker", 10.0, 3, 5.0, 13.0, 100.0, None, None,
         t(2021, 1, 1), t(2021, 1, 1)),
        ("a", 2020, "op", "tanker", 10.0, 3, 6.0, 15.0, 100.0, None, None,
         t(2025, 2, 1), t(2025, 2, 1)),
        ("b", 2020, "op", "tanker", 10.0, 3, -1.0, 13.0, 100.0, None, None,
         t(2021, 1, 1), t(2021, 1, 1)),
        ("b", 2020, "op", "tanker", 10.0, 3, -1.0, 13.0, 100.0, None, None,
         t(2021, 1, 1), t(2021, 1, 1)),
        ("c", 2021, "op", "tanker", 10.0, 3, 4.0, 13.0, 0.0, None, None,
         t(2025, 3, 1), t(2025, 3, 1)),
        ("d", 2019, None, None, None, None, float("nan"), None, None, None, None,
         t(2020, 1, 1), t(2020, 6, 1)),
    ]
    return spark.createDataFrame(rows, ENTITY_YEAR_SCHEMA)


def test_merge_actions_and_rerun(spark):
    ey = _panel_rows(spark)
    cutoff = TB.cutoff_literal(TB.DEFAULT_CUTOFF)
    old, new = ey.where(F.col("created_at") < cutoff), ey.where(F.col("created_at") >= cutoff)
    merged = TB.merge_versions(old, new)
    actions = {(r.entity_id, r.year): r.action for r in merged.collect()}
    assert actions == {("a", 2020): "updated", ("b", 2020): "unchanged",
                       ("c", 2021): "inserted", ("d", 2019): "unchanged"}
    table = merged.select("entity_id", "year", *[f"_v.{c}" for c in
                                                 merged.schema["_v"].dataType.fieldNames()])
    again = TB.merge_versions(table.select(*[f.name for f in ENTITY_YEAR_SCHEMA.fields]), new)
    assert {r.action for r in again.collect()} == {"unchanged"}
    fuel = {r.entity_id: r._v.fuel for r in merged.collect()}
    assert fuel["a"] == 6.0


def test_quarantine_keeps_every_row(spark, scratch, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    _panel_rows(spark).write.parquet(f"{root}/entity_year.parquet")
    out = quarantine_impossible(spark, root, out_dir=f"{scratch}/quarantine").collect()
    assert len(out) == 6
    reasons = sorted((r.entity_id, r.reason) for r in out if r.quarantined)
    assert reasons == [("b", "negative_fuel"), ("b", "negative_fuel"), ("c", "zero_km_with_fuel")]


def test_refresh_overwrites_only_touched_years(spark, scratch):
    root = data_dir("sf0.001")
    results = f"{scratch}/results"
    # A results partition for a year no late row touches must survive.
    spark.createDataFrame([("keep", 1990, 0.5, 0.0, 1, 1)],
                          "entity_id string, year int, percentile_co2 double, zscore_co2 double,"
                          " rank_in_type int, rank_global int").write.partitionBy("year").parquet(
        results)
    out = TB.late_restatement_refresh(spark, root, results_dir=results)
    ey = load(spark, root, "entity_year")
    touched = {r.year for r in ey.where(F.col("created_at") >= TB.cutoff_literal(
        TB.DEFAULT_CUTOFF)).select("year").distinct().collect()}
    assert {r.year for r in out.select("year").distinct().collect()} <= touched
    stored = spark.read.parquet(results)
    assert stored.where(F.col("year") == 1990).count() == 1
    assert stored.where(F.col("year") != 1990).count() == out.count()


def test_csv_reports_read_back(spark, scratch):
    out = TB.report_export(spark, data_dir("sf0.001"), out_dir=f"{scratch}/reports")
    rows = out.count()
    assert rows > 0
    import glob
    import os
    years = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/reports/year=*"))
    assert years and all(y.startswith("year=") for y in years)
    first = sorted(glob.glob(f"{scratch}/reports/{years[0]}/*.csv"))[0]
    with open(first, encoding="utf-8") as fh:
        assert fh.readline().strip().startswith("entity_id,operator_id,type,co2_per_km")


def test_tables_are_replaced_in_place(spark):
    name = "replaced_for_the_test"
    first = replace_table(_panel_rows(spark), name)
    again = replace_table(_panel_rows(spark).where("year = 2019"), name)
    assert (first.count(), again.count(), spark.table(name).count()) == (6, 1, 1)
    # Other columns, and no rows.
    assert replace_table(spark.range(3), name).columns == ["id"]
    empty = empty_table(spark, name, ENTITY_YEAR_SCHEMA)
    assert (empty.columns, empty.count()) == ([f.name for f in ENTITY_YEAR_SCHEMA.fields], 0)


def test_feature_and_panel_jobs_leave_only_the_new_rows(spark):
    root = data_dir("sf0.001")
    for _ in range(2):
        features = TB.features_table(spark, root)
        rebuilt = panel_rebuild(spark, root)
    benchmark = {(r.entity_id, r.year): r for r in peer_benchmark(spark, root).collect()}
    got = {(r.entity_id, r.year): r for r in spark.table("features_entity_year").collect()}
    assert len(got) == features.count() and got.keys() == benchmark.keys()
    previous = {(i, y + 1): r.co2_per_km for (i, y), r in benchmark.items()}
    for key, r in got.items():
        want = benchmark[key]
        assert (r.co2_per_km, r.fuel_per_km, r.percentile_co2_peer, r.cluster_id) == (
            want.co2_per_km, want.fuel_per_km, want.percentile_co2, want.cluster)
        assert r.zscore_co2_peer == pytest.approx(want.zscore_co2)
        assert (r.size_bucket, r.age_bucket) == tuple(
            None if x is None else str(x) for x in (want.size_bucket, want.age_bucket))
        assert r.co2_prev_1y == previous.get(key)
    panel = spark.table("spark_catalog.default.entity_year")
    ledger = spark.table("spark_catalog.default.upload_log")
    assert panel.count() == rebuilt.count() > 0
    assert ledger.count() == ledger.select("filepath").distinct().count() > 0
