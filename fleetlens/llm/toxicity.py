"""Toxic documents: a linear classifier over character n-grams.

Features are the character n-grams inside the distinct words of a passage. Each
is scaled by its naive Bayes log-count ratio, the logarithm of how much more often
toxic training texts have it, and logistic regression weighs the scaled
features. A text is as toxic as its worst passage, so neither length nor clean
text around an insult changes the score. A word's n-grams add up to one number,
so scoring a passage is one sum over its distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import crc_mod
from fleetlens.llm.texts import mix
from fleetlens.sources.tables import read_table

BINS = 1 << 20
SIZES = (3, 4, 5)
KNOWN_WORDS = 400_000
#: Training reads at most this many labelled documents of each class.
TRAINING_ROWS = 2_000
#: Words in a passage; each begins half-way through the one before.
PASSAGE_WORDS = 200
_WORD = re.compile(r"[^\W\d_]+")


def passages(text: str | None) -> list[set[str]]:
    """The distinct words of each passage of a whole text, at least one."""
    words, half = _WORD.findall((text or "").lower()), PASSAGE_WORDS // 2
    parts = [set(words[k:k + half]) for k in range(0, max(len(words), 1), half)]
    return [a | b for a, b in pairwise(parts)] or parts


def ngram_bins(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all character n-grams of the words, which are padded with a
    space at either end, and the number of the word that each belongs to."""
    letters = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), np.uint32)
    edge = np.cumsum([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), np.diff(edge, prepend=0))
    codes = mix(letters.astype(np.uint64) + np.uint64(1))
    bins, owners = [], []
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        rolled = rolled[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        if n in SIZES and len(rolled):
            whole = owner[:len(rolled)] == owner[n - 1:]
            bins.append((mix(rolled[whole]) % np.uint64(BINS)).astype(np.int64))
            owners.append(owner[:len(rolled)][whole])
    return np.concatenate(bins), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Weights by n-gram bin, and the intercept."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return self.weights, self.bias

    def __setstate__(self, state):
        self.weights, self.bias = state
        self.known = {}

    def totals(self, texts: list[list[set[str]]]) -> list[list[float]]:
        """The summed weights of each passage of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*(words for text in texts for words in text)) - self.known.keys())
        for k in range(0, len(new), 20_000):
            part = new[k:k + 20_000]
            bins, owners = ngram_bins(part)
            sums = np.bincount(owners, self.weights[bins], len(part))
            self.known.update(zip(part, sums.tolist(), strict=True))
        return [[sum(map(self.known.__getitem__, words)) for words in text] for text in texts]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of the toxic class for the worst passage of whole texts."""
        worst = np.array([max(sums) for sums in self.totals([passages(t) for t in texts])])
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -500, 500)))


def fit(texts: list[str | None], toxic: np.ndarray, smoothing: float = 0.5,
        surprise: float = 3.0, penalty: float = 1e-3, steps: int = 200) -> ToxicityModel:
    """Log-count ratios, then logistic regression by accelerated gradient steps.

    Features are the n-grams that toxic texts have more often, by at least
    ``surprise`` standard errors of the ratio, and no weight is negative:
    toxicity is what a text has, and clean words do not make up for it.
    With one class or none to learn from, every score is that class's share."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BINS), float(np.log(share / (1 - share))))
    counts = np.full((2, BINS), smoothing)
    found = []
    for text, bad in zip(texts, toxic.astype(int).tolist(), strict=True):
        words = sorted(set().union(*passages(text)))
        found.append(np.unique(ngram_bins(words)[0]).astype(np.int32) if words
                     else np.zeros(0, np.int32))
        counts[bad, found[-1]] += 1
    ratio = np.log(counts[1] / toxic.sum()) - np.log(counts[0] / (~toxic).sum())
    ratio[ratio < surprise * np.sqrt((1 / counts).sum(axis=0))] = 0
    found = [bins[ratio[bins] > 0] for bins in found]
    rows = np.repeat(np.arange(len(found)), [len(bins) for bins in found])
    used, columns = np.unique(np.concatenate(found), return_inverse=True)
    scale = ratio[used]
    values = scale[columns]
    w, bias, ahead, ahead_bias, t = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0, 1.0
    # The mean curvature along the features' common direction bounds the step.
    reach = np.bincount(rows, values, len(found))
    push = np.bincount(columns, values * reach[rows], len(used)) / len(found)
    rate = 4 / (push.max(initial=0) / max(scale.min(initial=1), 1e-9) + 1)
    for _ in range(steps):
        margin = np.bincount(rows, values * ahead[columns], len(found)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) / len(found)
        slope = np.bincount(columns, values * error[rows], len(used)) + penalty * ahead
        new, new_bias = np.maximum(ahead - rate * slope, 0), ahead_bias - rate * error.sum()
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / after * (new - w)
        ahead_bias = new_bias + (t - 1) / after * (new_bias - bias)
        w, bias, t = new, new_bias, after
    weights = np.zeros(BINS)
    weights[used] = w * scale
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
          rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled documents outside ``held_out``: at most ``rows`` of each
    class, those whose hashed ids come first. This sample is all that reaches
    the driver."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if held_out is not None:
        known = known.where(~held_out)
    order = F.xxhash64("doc_id", F.lit(5))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(
            order, "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    found = found.sort_values(["doc_id", "text"], ignore_index=True).head(2 * rows)
    return fit(found["text"].tolist(), found["toxic"].to_numpy(dtype=bool))


def score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The probability of the toxic class for the worst passage of each whole text.
    Null and empty texts get the score of a text without features."""
    shared = spark.sparkContext.broadcast(model)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([x for k in range(0, len(texts), 200)
                            for x in shared.value.scores(texts.slice(k, 200).to_pylist())],
                           pa.float64())
        # The Python worker goes on to other tasks and may idle beside other stages.
        shared.value.known.clear()
        pa.default_memory_pool().release_unused()
    # Spark runs a nondeterministic function once per row, even if several
    # expressions read its result.
    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("string"))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    A third of the ids, by checksum, never serves for training. Rows that
    repeat an id are scored each; a null id is not held out. Other columns are
    ignored; an empty table gives an empty result, and without labels every
    score is 0.5.
    """
    held_out = crc_mod("doc_id", 3) == 1
    model = train(docs, labels, held_out)
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        score(docs.sparkSession, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the stored documents, learnt from the stored labels."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
