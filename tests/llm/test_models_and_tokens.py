"""Classifiers on held-out rows, exact token round trips, shards and mixtures."""

from __future__ import annotations

import random
import tracemalloc
import warnings
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import bpe, language_id, licenses, mixing, sharding, toxicity
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir


def test_tokens_match_the_library(spark):
    vocabulary = bpe.vocabulary_file()
    library, code = Tokenizer.from_str(vocabulary), bpe.TrieEncoder(vocabulary)
    draw = random.Random(3)
    letters = ("abcdefghij KLMNOP \t\x1c\x85\xa0 'stll 're0123½²٣ äÄßẞİıσςΣéé́ ☃👩‍👧日本語"
               "한국어!?.,--__\x00ﬁ")
    texts = ["".join(draw.choices(letters, k=draw.randrange(30))) + draw.choice(
        ["", "<|endoftext|>", "<|startoftext|>x", " <|EndOfText|>", "it's", "internationalization"])
        for _ in range(3000)] + ["word" * 5000]
    for text, ids in zip(texts, code.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert code.decode(ids) == library.decode(want, skip_special_tokens=False)
    df = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "a b", 0)],
                               "doc_id long, text string, ids int")
    assert sorted((r.n_tokens, r.decoded) for r in bpe.encoded(df, vocabulary).collect()) == [
        (0, ""), (0, ""), (2, "a</w> b</w>")]


def test_shards_carry_the_mixture(spark):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 5), None if i % 50 == 0 else
             "hot" if i % 3 else f"s{i % 4}", 0) for i in range(1003)] + [(5, "é", "hot", 0)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    got = sharding.even_shards(df, 8).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    source = {r[0]: r[2] or "" for r in rows}
    per = got.assign(s=got.doc_id.map(source)).groupby(["s", "shard"]).size().unstack(fill_value=0)
    assert (per.max(axis=1) - per.min(axis=1)).max() <= 3
    assert sorted(zip(got.doc_id, got.text_crc32, strict=True)) == sorted(
        (r[0], zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sharding.even_shards(df.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    root = data_dir("sf0.01")
    labels = read_table(spark, root, "labels")
    got = toxicity.document_toxicity(spark, root).where("held_out").join(
        labels.select("doc_id", "toxic"), "doc_id").toPandas()
    assert got.predicted[got.toxic == 1].mean() >= 0.7
    assert got.predicted[got.toxic == 0].mean() <= 0.03
    odd = spark.createDataFrame([(None, None, 1), (2, "", 1)],
                                "doc_id long, text string, toxicity int")
    rows = toxicity.toxicity(odd, labels.limit(0)).collect()
    assert sorted((r.doc_id or 0, r.held_out, r.score, r.predicted) for r in rows) == [
        (0, False, 0.5, 0), (2, zlib.crc32(b"2") % 3 == 1, 0.5, 0)]


def test_length_does_not_change_toxicity(spark):
    """Clean texts around a toxic one, and many clean texts in one."""
    root = data_dir("sf0.1")
    rows = read_table(spark, root, "documents").join(
        read_table(spark, root, "labels").where("toxic is not null"), "doc_id").select(
        "doc_id", "text", "toxic").orderBy("doc_id").toPandas()
    held = np.array([zlib.crc32(str(i).encode()) % 3 == 1 for i in rows.doc_id])
    model = toxicity.fit(rows.text[~held].tolist(), rows.toxic[~held].to_numpy(bool))
    clean = rows.text[held & (rows.toxic == 0)].tolist()
    toxic = rows.text[held & (rows.toxic == 1)].tolist()
    draw = random.Random(4)
    alone = model.scores(toxic)
    among = model.scores([" ".join([text, *draw.sample(clean, 50)]) for text in toxic])
    assert (among >= 0.7)[alone >= 0.75].all()
    joined = model.scores([" ".join(draw.sample(clean, 50)) for _ in range(50)])
    assert (joined >= 0.7).mean() <= 0.1


def test_languages_on_held_out_rows(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, " 12 !", "en")],
                                "doc_id long, text string, lang string")
    got = language_id.languages(docs.select("doc_id", "text", "lang").unionByName(odd)).join(
        docs.select("doc_id", "lang"), "doc_id", "left").toPandas()
    held = got[got.held_out & got.lang.notna()]
    assert (held.lang_pred == held.lang).mean() > 0.97
    assert got[got.doc_id < 0].lang_pred.tolist() == ["und", "und"]


def test_gradients_match_differences():
    model = language_id.LanguageModel(["a", "b"])
    draw = np.random.default_rng(1)
    windows, labels = draw.integers(0, 256, (6, 3)).astype(np.uint8), np.array([0, 1, 0])

    def loss():
        scores = model.positions(windows)[0]
        return -np.log(scores[:, labels, np.arange(3)].astype(float)).sum()

    scores, _, kept, _ = model.positions(windows, keep=True)
    scores[:, labels, np.arange(3)] -= 1
    slopes = model.out.T @ scores
    found = model.ahead.backward(windows, kept, slopes[:, :language_id.HIDDEN])
    for weights, slope in zip((model.ahead.bytes, model.ahead.state), found, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[at] += 0.01
        up = loss()
        weights[at] -= 0.02
        assert abs((up - loss()) / 0.02 - slope[at]) < 0.05 * abs(slope[at]) + 1e-3
        weights[at] += 0.01


def test_rates_meet_their_targets(spark):
    root = data_dir("sf0.01")
    got = mixing.document_rates(spark, root).toPandas()
    shares = np.stack(got.posteriors.to_numpy()) * got.tokens.to_numpy()[:, None]
    change = (shares * got.rate.to_numpy()[:, None]).sum(axis=0) / shares.sum(axis=0)
    assert np.allclose(change, [0.5, 1.1], atol=0.01) and (got.rate >= 0).all()


def test_licence_notices(spark):
    # Made-up documents around usual notices.
    texts = ["Some words.\nReleased under the MIT License.", None, "",
             "This work is licensed under a Creative Commons Attribution 4.0 International License.",
             "The court reserved judgement on the permission to build a school."]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                               "doc_id long, text string, families int")
    got = {r.doc_id: (r.families, [n.line for n in r.notices])
           for r in licenses.licence_notices(df).collect()}
    assert got == {0: (["mit"], [1]), 1: ([], []), 2: ([], []), 3: (["cc-by"], [0]), 4: ([], [])}


def test_wrapped_licence_notices(spark):
    # Usual headers, wrapped over lines, in made-up documents.
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    texts = [f"A first line.\n\n{gpl}\n#\n# More words.", f"/*\n{bsd}\n */", "One line.\nTwo lines."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(n.line, n.family) for n in r.notices]
           for r in licenses.licence_notices(df).collect()}
    assert got == {0: [(2, "gpl")], 1: [(1, "bsd")], 2: []}


def test_rare_languages_are_learnt(spark):
    # Made-up texts: one document in 200 is in another language.
    rows = [(i, "the cat sat on the mat", "en") if i % 200 else (i, "kissa istui matolla", "fi")
            for i in range(1, 801)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(df, rows=10).languages == ["en", "fi"]


def test_a_very_long_word_takes_memory_in_proportion():
    code = bpe.TrieEncoder(bpe.vocabulary_file())
    tracemalloc.start()
    ids = code.encode(["ab" * 60_000])[0]
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()
    assert code.decode(ids).replace(" ", "").replace("</w>", "") == "ab" * 60_000


def test_numbers_and_marks_are_no_letters():
    assert not any(language_id._LETTER.search(x) for x in ("² ½", "12_", "Ⅷ", "٣", "", "!"))
    assert all(language_id._LETTER.search(x) for x in ("a", "é", "日", "²x"))


def test_targets_out_of_reach_are_reported(spark):
    """One document belongs to both domains, so they can't part."""
    members = spark.createDataFrame([(1, 10, [0.5, 0.5])],
                                    "id long, tokens long, posteriors array<double>")
    with pytest.warns(UserWarning, match="miss their targets by up to 50"):
        mixing.fitted_rates(members, {0: 0.5, 1: 1.5})
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        mixing.fitted_rates(members, {0: 1.5, 1: 1.5})


def test_workers_free_what_a_task_learnt(spark):
    """The words of these texts are made up for the test."""
    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat('wort', id, ' text') AS text")
    vocabulary = bpe.vocabulary_file()
    shared = spark.sparkContext.broadcast(vocabulary)
    assert bpe.encoded(docs, vocabulary).where("n_tokens > 0").count() == 64

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(bpe.encoder(shared.value).pieces)]})

    assert docs.mapInArrow(held, "n long").agg({"n": "sum"}).first()[0] == 0
