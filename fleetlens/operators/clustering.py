"""K-means peer clusters on vehicle size and age.

Points are ``(size, age)`` with nulls as 0. Many vehicle-years share a point,
so the fit runs on *distinct* points weighted by their count: the weighted
k-means objective equals the one over all rows, while the training set is
bounded by the number of distinct (size, age) pairs instead of the rows.
MLlib finds the centres (k-means|| start); a few exact Lloyd passes then make
sure every centre is the mean of the points nearest to it. Cluster numbers
follow ascending centre size, then age, so they do not depend on seeding.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centres (size, age) used when no fitted model is given.
DEFAULT_CENTRES = [(15.0, 3.0), (15.0, 12.0), (28.0, 5.0), (28.0, 15.0),
                   (40.0, 5.0), (40.0, 15.0)]


def _coords(features: list[str]) -> list[Column]:
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]


def nearest_centre(coords: list[Column], centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties to the lower index."""
    candidates = []
    for idx, centre in enumerate(centres):
        sq = None
        for c, v in zip(coords, centre):
            term = (c - F.lit(float(v))) * (c - F.lit(float(v)))
            sq = term if sq is None else sq + term
        candidates.append(F.struct(F.sqrt(sq).alias("d"), F.lit(idx).alias("i")))
    return F.least(*candidates)["i"].cast("int")


def assign_clusters(df: DataFrame, centres: list[tuple[float, ...]] | None = None,
                    features: list[str] | None = None, out: str = "cluster") -> DataFrame:
    """Add the index of the nearest centre to every row."""
    features = features or ["size", "age"]
    centres = centres or DEFAULT_CENTRES
    return df.withColumn(out, nearest_centre(_coords(features), centres))


def _weighted_points(df: DataFrame, features: list[str]) -> DataFrame:
    coords = _coords(features)
    return (df.select(*[c.alias(f"_x{i}") for i, c in enumerate(coords)])
              .groupBy(*[f"_x{i}" for i in range(len(features))])
              .agg(F.count(F.lit(1)).cast("double").alias("_w")))


def _lloyd_pass(points: DataFrame, centres: list[tuple[float, ...]], dim: int):
    xs = [F.col(f"_x{i}") for i in range(dim)]
    assigned = points.withColumn("_c", nearest_centre(xs, centres))
    rows = (assigned.groupBy("_c")
            .agg(*[(F.sum(F.col(f"_x{i}") * F.col("_w")) / F.sum("_w")).alias(f"m{i}")
                   for i in range(dim)], F.sum("_w").alias("n"))
            .collect())
    return {r["_c"]: (tuple(r[f"m{i}"] for i in range(dim)), int(r["n"])) for r in rows}


def fit_centres(df: DataFrame, k: int = 6, features: list[str] | None = None, seed: int = 42,
                max_iter: int = 300) -> list[dict]:
    """Fit k-means and return ``[{'cluster', 'centre', 'n_points'}]`` sorted by centre.

    The weighted distinct points are cached for the iterations; only centres
    and counts (k rows) reach the driver. Passes go on until no centre moves by
    more than rounding, which the order of a shuffle can change.
    """
    features = features or ["size", "age"]
    dim = len(features)
    points = _weighted_points(df, features).persist()
    try:
        assembled = VectorAssembler(inputCols=[f"_x{i}" for i in range(dim)],
                                    outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, weightCol="_w",
                       featuresCol="features").fit(assembled)
        centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        moved = True
        while moved:
            summary = _lloyd_pass(points, centres, dim)
            updated = [summary[i][0] if i in summary else centres[i] for i in range(len(centres))]
            moved = any(abs(a - b) > 1e-9 * (1 + abs(b)) for new, old in zip(updated, centres)
                        for a, b in zip(new, old))
            centres = updated
        order = sorted(range(len(centres)), key=lambda i: centres[i])
        return [{"cluster": rank, "centre": centres[i],
                 "n_points": summary.get(i, (None, 0))[1]} for rank, i in enumerate(order)]
    finally:
        points.unpersist()


def standardize(df: DataFrame, features: list[str], suffix: str = "_std") -> DataFrame:
    """Standardise each feature to mean 0 and unit (sample) standard deviation."""
    stats = df.agg(*[F.avg(f).alias(f"mu_{f}") for f in features],
                   *[F.stddev_samp(f).alias(f"sd_{f}") for f in features]).first()
    out = df
    for f in features:
        sd = stats[f"sd_{f}"] or 1.0
        out = out.withColumn(f + suffix, (F.col(f) - F.lit(stats[f"mu_{f}"])) / F.lit(sd))
    return out
