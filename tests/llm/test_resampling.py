"""The draw of target-like documents against plain Python on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from fleetlens.llm.resampling import ngram_crcs, resampled

ODD = [None, "", " .,; ", "One", "ONE", "it's 3x-4Y", "é É ß\x00日本 語", "x" * 50_000, "a " * 9000,
       "\x7f\x80 z"]


def _ngrams(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                   for i in range(len(words) - n + 1)]


def test_ngram_crcs_equal_crcs_of_the_ngrams():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("aBz 09.é\n", k=draw.randrange(80))) for _ in range(300)]
    for text in texts:
        for longest in (1, 3):
            got = ngram_crcs((text or "").encode(), longest).tolist()
            assert got == [crc32(x.encode()) for x in _ngrams(text, longest)[1]]


def _plain(docs, target, percent, least, longest, buckets, seed):
    found = {i: _ngrams(t, longest) for i, t in docs}
    s = Counter(crc32(f.encode()) % buckets for _, fs in found.values() for f in fs)
    t = Counter(crc32(f.encode()) % buckets for x in target for f in _ngrams(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) /
                                       ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = {}
    for i, (words, fs) in found.items():
        weight = sum(gain[crc32(f.encode()) % buckets] for f in fs) // max(1, len(fs))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))
        rows[i] = [len(words), len(fs), weight, weight + noise]
    able = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:len(able) * percent // 100])}
    return {i: (*r[1:], ranks.get(i)) for i, r in rows.items()}


def test_draw_equals_plain_python(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("red blue green tax law sea Ship road 42".split(),
                                   k=draw.randrange(1, 60))) for _ in range(400)]
    docs = list(enumerate(ODD + texts + texts[:20]))
    target = ["the ship at sea", "sea law " * 30, None, ""]
    df = spark.createDataFrame([(i, t, "x", i) for i, t in docs],
                               "doc_id long, text string, buckets string, id long")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = resampled(df, goal, percent=25, longest=longest, buckets=50).collect()
        want = _plain(docs, target, 25, 20, longest, 50, 2024)
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "sea " * 30)] * 10 + [(None, "law " * 30)],
                                 "doc_id long, text string")
    none = docs.limit(0)
    assert resampled(none, docs).collect() == []
    rows = resampled(docs, none, percent=50).collect()
    assert len(rows) == 11
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
