"""Mixing sources to target weights with soft domain membership.

A classifier trained on the labelled documents gives every document a
probability for each domain. Document rates, zero or more, are then fitted so
that the expected tokens of each domain match their targets: projected gradient
steps on the least squares of the domains' relative errors. A step needs only
one sum per domain over all documents. Everything runs in DataFrame and SQL
functions and Spark's own classifier.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.sources.tables import read_table

FEATURES = 1 << 12
#: The classifier is fitted on at most this many labelled documents.
TRAINING_ROWS = 4_000
TOLERANCE, MOST_STEPS = 1e-3, 100


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def domain_posteriors(docs: DataFrame, labels: DataFrame, domain: str,
                      id_col: str = "doc_id", text_col: str = "text",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """``id, tokens, posteriors``: words of each whole text, and the probability
    of each domain 0, 1, ... of the labels' column ``domain``. Without labels
    of two domains, all documents belong to domain 0. The columns ``carry``
    come along."""
    known = labels.where(F.col(domain).isNotNull() & (F.col(domain) >= 0)).select(
        F.col(id_col).alias("id"), F.col(domain).cast("double").alias("domain")).orderBy(
        F.xxhash64(id_col), id_col).limit(TRAINING_ROWS)
    words = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"),
                        *carry)
    counts = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features", binary=True)
    sample = stored(words.drop(*carry).join(F.broadcast(known), "id"), "labelled")
    tokens = F.size("words").cast("long").alias("tokens")
    if sample.select("domain").distinct().count() < 2:
        return words.select("id", tokens, F.array(F.lit(1.0)).alias("posteriors"), *carry)
    model = LogisticRegression(labelCol="domain", regParam=0.01, maxIter=30).fit(
        counts.transform(sample))
    return model.transform(counts.transform(words)).select(
        "id", tokens, vector_to_array("probability").alias("posteriors"), *carry)


def fitted_rates(members: DataFrame, targets: dict[int, float],
                 least: float = 0.0) -> DataFrame:
    """Add ``rate`` to ``id, tokens, posteriors``. ``targets`` scales a domain's
    present expected tokens; a domain that it leaves out keeps its total.

    Each step moves a document's rate against its domains' relative errors and
    raises it to ``least`` where it falls below, so documents with equal memberships get equal rates. Steps
    end when every domain is within ``TOLERANCE`` of its target, or when they
    no longer come closer (targets can contradict each other), or after
    ``MOST_STEPS``; a warning then says by how much they miss."""
    size = members.select(F.size("posteriors")).first()
    if size is None:
        return members.withColumn("rate", F.lit(1.0))
    domains = range(size[0])

    def totals(rate: Column) -> list[float]:
        row = members.agg(*[F.sum(F.col("posteriors")[d] * F.col("tokens") * rate)
                            for d in domains]).first()
        return [float(x or 0) for x in row]

    present = totals(F.lit(1.0))
    wanted = [present[d] * targets.get(d, 1.0) for d in domains]
    moves: list[list[float]] = []
    best = None
    while True:
        rate = F.aggregate(
            F.array(*[F.array(*map(F.lit, m)) for m in moves]), F.lit(1.0),
            lambda r, m: F.greatest(F.lit(float(least)), r - sum(
                (F.col("posteriors")[d] * m[d] for d in domains), F.lit(0.0)))
        ) if moves else F.lit(1.0)
        error = [(t - w) / p if p else 0.0
                 for t, w, p in zip(totals(rate), wanted, present, strict=True)]
        worst = max(map(abs, error))
        if worst <= TOLERANCE or len(moves) >= MOST_STEPS or (
                best is not None and worst > 0.999 * best):
            if worst > TOLERANCE:
                warnings.warn(f"domain totals miss their targets by up to {worst:.1%} "
                              f"after {len(moves)} steps", stacklevel=2)
            return members.withColumn("rate", rate)
        best = worst
        moves.append(error)


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[int, float],
          domain: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          seed: int = 23, least: float = 0.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``id_col``, ``tokens``, ``posteriors``, ``rate`` and
    ``copies``, a whole number of copies whose expectation is the rate, drawn by
    a seeded hash of the id. No rate is below ``least``: from one on, every
    document has a copy. The columns ``carry`` come along.

    Null and empty texts have no tokens; their rate follows from their features
    alone. A null id draws like any other value, and rows that repeat an id draw
    the same. Other columns are ignored; an empty table gives an empty result.
    """
    members = stored(domain_posteriors(docs, labels, domain, id_col, text_col, carry), "members")
    draw = F.xxhash64(F.lit(seed), F.col("id")) / F.lit(2.0 ** 64) + 0.5
    return fitted_rates(members, targets, least).select(
        F.col("id").alias(id_col), "tokens", "posteriors", "rate",
        F.floor(F.col("rate") + draw).cast("int").alias("copies"), *carry)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates that halve the stored documents' low-quality tokens and raise the
    others by a tenth."""
    return mixed(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                 {0: 0.5, 1: 1.1})
