"""Licence notices in documents: a trained paragraph classifier.

A logistic regression over hashed word n-grams names the licence family of each
paragraph: a run of lines up to one without words, and each line by itself. It
is trained on variations of the templates below
and, as the unknown class, on paragraphs of the corpus. Its probabilities are
calibrated on variations that it has not seen, and a prediction stands only if
the paragraph also shares enough word pairs with a template of that family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import SPACES, mix, text_chunks, word_hashes
from fleetlens.sources.tables import read_table

BINS = 1 << 16
#: Paragraphs for the unknown class come from at most this many documents.
TRAINING_ROWS = 500
UNKNOWN = "unknown"

#: Usual notices by licence family.
TEMPLATES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License.",
               "Licensed under the Apache License, Version 2.0.",
               "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International "
              "License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License.", "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                 "International License.", "Licensed under CC BY-SA 4.0."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            "Foundation.",
            "This work is licensed under the GNU General Public License, version 3.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files.", "Released under the MIT License.",
            "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has dedicated all copyright "
                      "to the public domain (CC0 1.0)."],
    "reserved": ["Copyright. All rights reserved.",
                 "No part of this publication may be reproduced without prior written "
                 "permission."],
}
FAMILIES = [UNKNOWN, *TEMPLATES]


def paragraph_ngrams(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of single words and of word pairs, and the paragraph of each.
    Punctuation counts as white space."""
    letters = np.where(_PUNCTUATION[data], 32, data).astype(np.uint8)
    words, bounds = word_hashes(letters, cuts)
    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(bounds))
    same = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])[same]
    return np.concatenate([words, pairs]), np.concatenate([owner, owner[1:][same]])


_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in "!\"#$%&'()*+,-/:;<=>?@[\\]^_`{|}~."]] = True


def paragraph_leads(data: np.ndarray, cuts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The first line of each paragraph. ``cuts`` bounds the lines, and ``firsts``
    are the first lines of the texts. Comment signs alone are no words."""
    solid = np.concatenate([[0], np.cumsum(~(_PUNCTUATION | SPACES)[data])])
    bare = solid[cuts[1:]] == solid[cuts[:-1]]
    leads = bare.copy()
    leads[1:] |= bare[:-1]
    leads[firsts] = True
    return np.flatnonzero(leads)


def _ngrams(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(paragraph_ngrams(data, np.array([0, len(data)]))[0])


class LicenceModel:
    """Weights by n-gram and family, a temperature for calibration, and the
    templates' n-grams."""

    def __init__(self, others: list[str], seed: int = 9, steps: int = 300):
        draw = np.random.default_rng(seed)
        samples = [(k, v) for k, family in enumerate(FAMILIES[1:], 1)
                   for text in TEMPLATES[family] for v in self._variations(text, draw)]
        samples += [(0, _ngrams(text)) for text in others if text.strip()]
        samples += [(0, _ngrams(" ".join(draw.permutation(text.split())[:k % 7 + 1])))
                    for texts in TEMPLATES.values() for text in texts for k in range(6)]
        unseen = [x for i, x in enumerate(samples) if i % 4 == 3]
        samples = [x for i, x in enumerate(samples) if i % 4 != 3]
        self.weights = np.zeros((BINS, len(FAMILIES)), np.float32)
        self.bias, self.scale = np.zeros(len(FAMILIES)), 1.0
        rows, bins, labels = self._flat(samples)
        size = np.bincount(labels, minlength=len(FAMILIES))
        weight = (1 / size)[labels] / len(FAMILIES)
        for step in range(steps):
            error = self._softmax(self._sums(rows, bins, len(samples)))
            error[np.arange(len(samples)), labels] -= 1
            error *= weight[:, None] * 8 / (1 + step / 100)
            np.subtract.at(self.weights, bins, error[rows].astype(np.float32))
            self.bias -= error.sum(axis=0)
        rows, bins, labels = self._flat(unseen)
        sums = self._sums(rows, bins, len(unseen))
        self.scale = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0), key=lambda s: -np.log(
            self._softmax(sums * s)[np.arange(len(labels)), labels] + 1e-12).mean())
        self.templates = [[]] + [[_ngrams(t) for t in TEMPLATES[f]] for f in FAMILIES[1:]]

    @staticmethod
    def _variations(text: str, draw: np.random.Generator) -> list[np.ndarray]:
        words = text.split()
        made = [_ngrams(text)]
        for _ in range(11):
            kept = [w for w in words if draw.random() > 0.12]
            made.append(_ngrams(" ".join(kept or words)))
        return made

    @staticmethod
    def _flat(samples: list[tuple[int, np.ndarray]]):
        rows = np.repeat(np.arange(len(samples)), [len(v) for _, v in samples])
        bins = (np.concatenate([v for _, v in samples]) % np.uint64(BINS)).astype(np.int64)
        return rows, bins, np.array([k for k, _ in samples])

    def _sums(self, rows: np.ndarray, bins: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(rows, self.weights[bins, k], n)
                         for k in range(len(FAMILIES))], axis=1) + self.bias

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def notices(self, data: np.ndarray, cuts: np.ndarray, least: float,
                overlap: float) -> list[tuple[int, int, float]]:
        """Paragraph, family and probability of every confirmed notice."""
        grams, owner = paragraph_ngrams(data, cuts)
        # Only paragraphs with a word or pair of some template can be notices.
        known = np.isin(grams, np.concatenate([t for ts in self.templates for t in ts]))
        share = np.bincount(owner, known, len(cuts) - 1) >= 3
        near = share[owner]
        if not near.any():
            return []
        chosen, rows = np.unique(owner[near], return_inverse=True)
        grams = grams[near]
        sums = self._sums(rows, (grams % np.uint64(BINS)).astype(np.int64), len(chosen))
        scores, found = self._softmax(sums * self.scale), []
        for i in np.flatnonzero((scores.argmax(axis=1) > 0) & (scores.max(axis=1) >= least)):
            family, own = int(scores[i].argmax()), grams[rows == i]
            if max(np.isin(t, own).mean() for t in self.templates[family]) >= overlap:
                found.append((int(chosen[i]), family, float(scores[i, family])))
        return found


def licence_notices(docs: DataFrame, least: float = 0.5, overlap: float = 0.6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``families`` (sorted, distinct) and
    ``notices``: line number from 0, family and calibrated probability. A notice
    that is wrapped over lines has the number of its paragraph's first line.

    A notice needs a probability of ``least``, and a template of its family of
    which it has the share ``overlap`` of words and word pairs. Null and empty
    texts have none. Rows that repeat an id are read each; other columns are
    ignored; an empty table gives an empty result.
    """
    others = docs.where(F.col(text_col).isNotNull()).select(id_col).orderBy(
        F.xxhash64(id_col), id_col).limit(TRAINING_ROWS).distinct()
    sample = docs.select(id_col, text_col).join(F.broadcast(others), id_col).select(
        F.substring_index(text_col, "\n", 3).alias("text")).orderBy("text").limit(TRAINING_ROWS)
    known = {t for texts in TEMPLATES.values() for text in texts for t in text.lower().split()
             if len(t) > 5}
    lines = [line for row in sample.collect() for line in (row.text or "").split("\n")
             if not known & set(line.lower().replace(".", " ").replace(",", " ").split())]
    shared = docs.sparkSession.sparkContext.broadcast(LicenceModel(lines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                breaks = np.flatnonzero(data == 10)
                cuts = np.sort(np.concatenate([offsets, breaks + 1]))
                begins = np.concatenate([[0], np.cumsum(
                    np.diff(np.searchsorted(breaks, offsets)) + 1)])
                found: list[list[dict]] = [[] for _ in range(last - first)]
                hits = shared.value.notices(data, cuts, least, overlap)
                leads = paragraph_leads(data, cuts, begins[:-1])
                ends = np.append(leads[1:], len(cuts) - 1)
                for k, family, score in shared.value.notices(
                        data, np.append(cuts[leads], cuts[-1]), least, overlap):
                    if not any(f == family and leads[k] <= at < ends[k] for at, f, _ in hits):
                        hits.append((int(leads[k]), family, score))
                for line, family, score in sorted(hits):
                    text = int(np.searchsorted(begins, line, "right")) - 1
                    found[text].append({"line": line - int(begins[text]),
                                        "family": FAMILIES[family], "score": score})
                kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()),
                                           ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([sorted({x["family"] for x in xs}) for xs in found],
                              pa.list_(pa.string())), pa.array(found, kind)],
                    [id_col, "families", "notices"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, families array<string>, "
             "notices array<struct<line: int, family: string, score: double>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the stored documents."""
    return licence_notices(read_table(spark, root, "documents"))
