"""Cell-level results on the stored sheet rows against plain Python rules."""

from __future__ import annotations

import hashlib
import math
import re

from fleetlens.plans import ingest as I
from tests.conftest import data_dir

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _number(text):
    if text is None:
        return None
    t = text.strip()
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_cast_numeric_follows_the_decimal_rule(spark):
    rows = I.cast_numeric(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.value == _number(r.raw), (r.raw, r.value)


def test_entity_key_is_truncated_md5_of_the_name(spark):
    rows = I.entity_key(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        if r.entity_name is None:
            assert r.entity_id is None
        else:
            assert r.entity_id == hashlib.md5(r.entity_name.encode("utf-8")).hexdigest()[:12]


def test_conformed_rows_are_typed_and_cleaned(spark):
    rows = I.conform_records(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.type is None or (r.type == r.type.strip().lower() and r.type != "")
        assert r.operator_id is None or (r.operator_id == r.operator_id.strip()
                                         and r.operator_id != "")
        assert r.year is None or 1900 < r.year < 2100
