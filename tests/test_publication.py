"""Multi-row headers and cell cleaning on small hand-made sheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import publication as P
from fleetlens.sources.tables import SHEET_ROWS_SCHEMA


def _sheet(spark, rows):
    return spark.createDataFrame([("p.xlsx", 0, "S", i, r) for i, r in enumerate(rows)],
                                 SHEET_ROWS_SCHEMA)


def test_flatten_fills_each_row_rightwards(spark):
    sheet = _sheet(spark, [["Ship", None, "Company"], ["Id", None, None],
                           ["IMO", "Name", "Name"], ["1", "a", "b"]])
    got = [r.name for r in P.flatten_headers(sheet, 3).orderBy("col_idx").collect()]
    assert got == ["Ship | Id | IMO", "Ship | Id | Name", "Company | Id | Name"]


def test_dedupe_names(spark):
    names = spark.createDataFrame([(0, "a"), (1, "a"), (2, ""), (3, "")], "col_idx int, name string")
    got = [r.unique_name for r in P.dedupe_names(names).orderBy("col_idx").collect()]
    assert got == ["a", "a__2", "col", "col__2"]


def test_missing_tokens_and_coercion(spark):
    raws = ["198,400", "#DIV/0!", "N/A", "abc", " 12 ", " nan", "NONE", None,
            "Division by zero!", "1e3"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    out = df.select(P.normalize_missing(F.col("raw")).alias("v")).select(
        "v", P.coerce_number(F.col("v")).alias("n")).collect()
    assert [r.v for r in out] == ["198,400", "#DIV/0!", None, "abc", "12", None, "NONE", None,
                                  "Division by zero!", "1e3"]
    assert [r.n for r in out] == [198400.0, None, None, None, 12.0, None, None, None, None,
                                  1000.0]


def test_layout_infers_numeric_columns_and_drops_empty(spark):
    # Made-up publication rows for the test: a numeric column with junk, a text
    # column, an always-empty column and an all-empty data row.
    header = [["Ship", "Ship", "Notes"], ["", "", ""], ["IMO", "Name", "Remark"]]
    data = [["1234567", "A", None], ["1234568.0", "B", None], [None, None, None],
            ["-", "C", None], ["7654321", "D", None], ["7654322", "E", None]]
    sheet = _sheet(spark, header + data)
    lay = P.build_layout(sheet)
    assert lay.names == ["Ship | IMO", "Ship | Name", "Notes | Remark"]
    assert lay.kept == [0, 1] and lay.kept_rows == 5
    assert lay.shares[0] == 0.8 and lay.numeric == {0}


def test_ship_peer_benchmark_matches_pandas(spark):
    import os

    import pandas as pd

    from fleetlens.plans import publication as PP

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    panel = PP.publication_to_panel(spark, root).toPandas()
    kept = panel[(panel.km > 0) & (panel.fuel > 0)].copy()
    kept["m"] = kept.co2 / kept.km
    g = kept.groupby(["type", "year"])["m"]
    kept["pct"] = g.rank(method="average") / g.transform("count")
    kept["rank"] = g.rank(method="min")
    got = PP.publication_peer_benchmark(spark, root).toPandas()
    both = kept.merge(got, on=["entity_id", "year"])
    assert len(both) == len(got) == len(kept)
    ok = both.m.notna()
    assert (abs(both.pct[ok] - both.percentile_co2[ok]) < 1e-12).all()
    assert (both["rank"][ok] == both.rank_in_type[ok]).all()
