"""Exact, near, vector and line duplicates against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from fleetlens.llm import minhash_dedup
from fleetlens.llm.components import connected
from fleetlens.llm.embedding_dedup import near_vectors
from fleetlens.llm.exact_dedup import FuseFilter, exact_duplicates
from fleetlens.llm.line_dedup import repeated_lines
from fleetlens.llm.minhash_dedup import near_duplicates

DOCS = "doc_id long, text string, id int, bands string"


def _texts():
    """Made-up texts: near and exact copies of several lengths, and odd ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefg", k=5)) for _ in range(3000)]
    texts = []
    for size in (3, 4, 6, 60, 200, 900):
        base = draw.choices(words, k=size)
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = draw.choice(words)
            texts.append("\n".join(copy).upper())
    texts += [None, "", " \t\n", "one", "ONE", "x" * 70_000, "\x85 word", "é É"]
    draw.shuffle(texts)
    return texts


def _sets(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _smallest(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_duplicates(df, words=4).collect()}
    sets = [_sets(t, 4) for t in texts]
    want = _smallest(len(texts), lambda i, j: 100 * len(sets[i] & sets[j])
                     >= 80 * len(sets[i] | sets[j]) > 0)
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [got[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    odd = spark.createDataFrame([(1, "a b", 0, ""), (1, "a b", 0, ""), (None, "A B", 0, ""),
                                 (None, None, 0, "")], DOCS)
    rows = near_duplicates(odd).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [
        (0, False), (1, False), (1, True), (1, True)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_nodes_of_a_bucket_all_meet(spark, monkeypatch):
    draw = random.Random(8)
    # One large bucket, and a long chain that is cheaper bucket by bucket.
    bands = {i: [1, 1000 + i] for i in range(25)}
    bands |= {i: [i, i + 1] + [2000 + draw.randrange(20)] * (i % 9 == 0) for i in range(100, 200)}
    df = spark.createDataFrame([(i, 10, b) for i, b in bands.items()],
                               "node long, size int, bands array<long>")
    monkeypatch.setattr(minhash_dedup, "BLOCK_SETS", 4)
    groups = {}
    for r in minhash_dedup.compared(df).collect():
        groups.setdefault((r.part, r.bucket, r.low, r.high), []).append((r.node, r.block))
    met = {(a, b) for (_, _, low, high), rows in groups.items()
           for a, i in rows for b, j in rows if (i, j) == (low, high)}
    for a in bands:
        for b in bands:
            if a < b and set(bands[a]) & set(bands[b]):
                assert (a, b) in met or (b, a) in met


def test_exact_duplicates(spark):
    texts = [*_texts(), "a b", "ab ", "a  b", "\xa0", "\xa0"]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for cut in (0, 20, len(texts)):
        got = {r.doc_id: r for r in exact_duplicates(
            df.where(f"doc_id < {cut}"), df.where(f"doc_id >= {cut}")).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(bare):
            same = [j for j, other in enumerate(bare) if other == text]
            keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(same), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_filters_never_miss_a_key():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 60_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 17, 1000, 30_000):
        made = FuseFilter.from_bytes(FuseFilter.build(keys[:n]).to_bytes())
        assert made.contains(keys[:n]).all()
        assert made.contains(keys[30_000:]).mean() < 0.001


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((6, 16))
    rows = [(base[i % 6] + draw.standard_normal(16) * 0.06 * (i % 3)) * (1 + i % 5)
            for i in range(60)]
    labels = [int(i % 7 == 0) for i in range(60)]
    vectors = [r.astype(np.float32).tolist() for r in rows] + [
        None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0]]
    labels += [0] * 7
    vectors.append(vectors[1])
    labels.append(None)
    df = spark.createDataFrame([(i, v, k, "x") for i, (v, k) in enumerate(
        zip(vectors, labels, strict=True))], "vec_id long, embedding array<float>, label int, "
                                            "node string")
    units = [np.array(v) / np.linalg.norm(v) for v in vectors[:60]]

    def linked(i, j):
        return i != j and max(i, j) < 60 and labels[i] == labels[j] and \
            units[i] @ units[j] >= 0.98

    got = {r.vec_id: r for r in near_vectors(df).collect()}
    want = _smallest(len(vectors), linked)
    for i in range(len(vectors)):
        assert got[i].n_links == sum(linked(i, j) for j in range(len(vectors)))
        assert got[i].component_id == want[i]
    assert near_vectors(df.limit(0)).count() == 0


def test_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("fleetlens.llm.components.TASK_LINKS", 40)
    chain = [(i, i + 1) for i in range(1, 150)] + [(200, 300), (300, 400), (7, 7), (None, 3)]
    df = spark.createDataFrame(chain, "a long, b long").repartition(6)
    got = dict(map(tuple, connected(df).collect()))
    assert got == dict.fromkeys(range(2, 151), 1) | {300: 200, 400: 200}


def test_repeated_lines(spark):
    passage = [" ".join(f"w{i}{j}" for j in range(20)) for i in range(3)]
    long_line = " ".join(f"v{j}" for j in range(60))
    texts = ["\n".join(["start", *passage, "end"]), "\n".join([*passage, "other"]).upper(),
             "\n".join(["x", *passage[:2]]), long_line, "y\n" + long_line, None, "", "y"]
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in repeated_lines(df).collect()}
    assert [got[i].copied for i in range(8)] == [[], [0, 1, 2], [], [], [1], [], [], []]
    assert [got[i].n_lines for i in range(8)] == [5, 4, 3, 1, 2, 1, 1, 1]
    assert [got[i].cleaned for i in range(8)] == [
        texts[0], "OTHER", texts[2], long_line, "y", None, "", "y"]
    assert repeated_lines(df.limit(0)).count() == 0


def test_short_texts_share_a_band():
    """Sets of five elements and the same without one: similarity 0.8."""
    draw, n = np.random.default_rng(7), 20_000
    for _ in range(4):
        sets = draw.integers(0, 2**63, (n, 5)).astype(np.uint64)
        keys = [minhash_dedup._band_keys(minhash_dedup.signatures(
            sets[:, :size].ravel(), np.arange(0, n * size + 1, size))) for size in (5, 4)]
        assert (keys[0] == keys[1]).any(axis=1).all()
