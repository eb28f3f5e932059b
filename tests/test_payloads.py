"""Vehicle payloads: the latest year, the history, and each year's forecasts."""

from __future__ import annotations

import json

from fleetlens.operators import panel
from fleetlens.plans import forecasts, tables
from fleetlens.plans.common import load
from tests.conftest import data_dir


def test_history_ends_with_the_latest_payload(spark):
    root = data_dir("sf0.001")
    history = {(r.entity_id, r.year): json.loads(r.payload)
               for r in tables.entity_payload_history(spark, root).collect()}
    latest = {r.entity_id: json.loads(r.payload)
              for r in tables.entity_payload(spark, root).collect()}
    base = panel.analysis_base(load(spark, root, "entity_year"))
    assert history.keys() == {tuple(r) for r in base.select("entity_id", "year").collect()}
    last = {}
    for entity, year in history:
        last[entity] = max(year, last.get(entity, 0))
    assert {e: _rounded(history[e, y]) for e, y in last.items()} == {
        e: _rounded(p) for e, p in latest.items()}
    # A year's forecasts are those of a panel that ends with it.
    want: dict = {}
    for r in forecasts.projections(forecasts.entity_fits(base.where("year <= 2021"))).collect():
        want.setdefault(r.entity_id, {})[r.horizon] = round(r.point, 9)
    for (entity, year), payload in history.items():
        if year == 2021:
            assert {f["horizon"]: round(f["point"], 9)
                    for f in payload["forecast"]} == want.get(entity, {})


def _rounded(payload):
    return json.loads(json.dumps(payload), parse_float=lambda x: round(float(x), 9))
