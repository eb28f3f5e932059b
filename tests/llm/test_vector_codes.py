"""Vector codes and codebooks against plain Python on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fleetlens.llm.vector_codes import assigned, compressed

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row int"


def _plain(rows, parts, entries, rounds, scale=4096):
    """The same training written out in whole numbers, without bounds."""
    whole = sorted((i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows)
    width = len(whole[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in whole]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k)
                   for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = [nearest(v[p], books[p])[1] for v in cut]
            for k in range(len(books[p])):
                mine = [v[p] for v, o in zip(cut, own, strict=True) if o == k]
                if mine:
                    books[p][k] = [sum(xs) // len(mine) for xs in zip(*mine, strict=True)]
    found = {}
    for (i, _), v in zip(whole, cut, strict=True):
        best = [nearest(v[p], books[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, books


def test_codes_equal_plain_training(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, .3) for _ in range(8)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, .08) for x in draw.choice(centres)]) for i in range(600)]
    rows += [(600 + i, rows[i][1]) for i in range(30)] + [(700, [0.0] * 8), (701, [1e3] * 8)]
    odd = [(800, None), (801, []), (802, [None] + [.1] * 7), (803, [float("nan")] * 8),
           (804, [float("inf")] * 8), (805, [1e30] * 8)]
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows + odd], SCHEMA)
    codes, books = compressed(df, carry=("label", "row"), parts=2, entries=5, rounds=6)
    want, want_books = _plain(rows, 2, 5, 6)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books
    assert codes.columns == ["vec_id", "label", "row", "code", "error"]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(2, [.5, .5], 1, "", 0), (1, [.5, .5], 1, "", 0)], SCHEMA)
    codes, books = compressed(df, parts=2)
    assert [tuple(r) for r in codes.orderBy("vec_id").collect()] == [(1, "0000", 0), (2, "0000", 0)]
    assert books.shape == (2, 2, 1)
    assert compressed(df.limit(0), parts=2)[0].collect() == []
    with pytest.raises(ValueError, match="do not split"):
        compressed(df, parts=3)


def test_bounds_spare_most_searches():
    draw = np.random.default_rng(5)
    values = (draw.normal(size=(4000, 4)) * 40 + draw.integers(0, 6, (4000, 1)) * 900).astype(int)
    book = values[:6].copy()
    state = np.zeros(4000, np.uint8), np.full(4000, -np.inf), np.zeros(4000, np.uint8)
    history, searched = [book], []
    for _ in range(8):
        searched.append(int(assigned(values, history, *state).sum()))
        distances = ((values[:, None] - history[-1][None]) ** 2).sum(axis=2)
        assert (state[0] == distances.argmin(axis=1)).all()
        history.append(np.array([values[state[0] == k].mean(axis=0) if (state[0] == k).any()
                                 else history[-1][k] for k in range(6)]).astype(int))
    assert searched[0] == 4000
    assert searched[-1] < 400
