"""Copied runs of lines against brute force on made-up lines."""

from __future__ import annotations

import random

from fleetlens.llm.line_dedup import repeated_lines


def _words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def _brute(texts, least):
    """All lines of runs that are found whole at an earlier place."""
    lines = [t.split("\n") for t in texts]
    places = [(d, i) for d, doc in enumerate(lines) for i in range(len(doc))]
    gone = [set() for _ in texts]
    for d, i in places:
        for e, j in places:
            if (e, j) >= (d, i):
                break
            n = 0
            while (i + n < len(lines[d]) and j + n < len(lines[e])
                   and lines[d][i + n].split() == lines[e][j + n].split()):
                n += 1
            if sum(len(x.split()) for x in lines[d][i:i + n]) >= least:
                gone[d] |= set(range(i, i + n))
    return [sorted(g) for g in gone]


def test_copied_runs_equal_brute_force(spark):
    draw = random.Random(12)
    pool = ["", "x"] + [_words(c, draw.randrange(1, 9)) for c in "abcdefgh"]
    texts = ["\n".join(draw.choices(pool, k=draw.randrange(1, 14))) for _ in range(90)]
    texts += [texts[3], "\n".join([texts[4], "new", texts[4]]), "", "x\n" * 30]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least in (1, 12):
        got = {r.doc_id: r for r in repeated_lines(df, least).collect()}
        want = _brute(texts, least)
        assert [got[i].copied for i in range(len(texts))] == want
        for i, text in enumerate(texts):
            kept = [x for k, x in enumerate(text.split("\n")) if k not in want[i]]
            assert got[i].cleaned == "\n".join(kept)


def test_parts_of_different_originals_are_no_copy(spark):
    a, b, c = (_words(x, 20) for x in "abc")
    texts = [f"{a}\n{b}\nx", f"y\n{b}\n{c}", f"{a}\n{b}\n{c}", f"z\n{a}\n{b}\n{c}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.cleaned for r in repeated_lines(df).collect()}
    assert [got[i] for i in range(4)] == [*texts[:3], "z"]
