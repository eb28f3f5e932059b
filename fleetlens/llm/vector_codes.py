"""Vector code compression: one short code per vector from trained codebooks.

Vectors are turned into integers and cut into equal parts, and each part
position has a codebook of entries trained by k-means. A code lists the nearest
entry of every part.

Most parts keep their entry from round to round, and bounds show it without a
search. A row remembers, for each part, a lower bound on its distance to every
other entry and the round in which that bound was exact (its stamp). All earlier
codebooks are kept, so the bound is lowered by how far the entries really moved
since then: the norm of the summed moves, never more than the sum of their norms.
Only parts whose own entry is not clearly nearer than the lowered bound compare
all entries again.

All distances that decide are exact integers. The codebooks are small and go
through Spark's driver; rows stay where they are, each round cached until the next
one is there, and a lost partition is computed again from its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.storage import stored
from fleetlens.operators.order import join_groups
from fleetlens.sources.tables import read_table

# Larger components would overflow the squared distance of a long vector.
LARGEST = 1 << 27
# Far above the rounding error of a distance, far below any difference that counts.
MARGIN = 1e-6


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _rows(column: pa.Array, dtype: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, parts).copy()


def assigned(values: np.ndarray, history: list[np.ndarray], entries: np.ndarray,
             bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
    """Bring the state of one part position up to the newest codebook, in place.

    ``values`` are the parts of the rows, ``history`` all codebooks of the
    position. Returns which rows had to compare all entries.
    """
    book = history[-1]
    moved = np.zeros((len(history), len(book)))
    for stamp, old in enumerate(history):
        moves = np.sqrt(((book - old) ** 2).sum(axis=1))
        for entry in range(len(book)):
            moved[stamp, entry] = np.delete(moves, entry).max(initial=0.0)
    own = np.sqrt(((values - book[entries]) ** 2).sum(axis=1))
    search = ~(own + MARGIN < bounds - moved[stamps, entries])
    if search.any():
        distances = ((values[search, None, :] - book[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        entries[search] = nearest
        distances = distances.astype(float)
        distances[np.arange(len(nearest)), nearest] = np.inf
        bounds[search] = np.sqrt(distances.min(axis=1))
        stamps[search] = len(history) - 1
    return search


def _round(history: list[np.ndarray]):
    """Assign every part of every row; the state travels with the row."""
    parts = history[0].shape[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch["vector"]).reshape(batch.num_rows, parts, -1)
            entries = _rows(batch["entries"], np.uint8, parts)
            bounds = _rows(batch["bounds"], np.float64, parts)
            stamps = _rows(batch["stamps"], np.uint8, parts)
            for p in range(parts):
                state = [np.ascontiguousarray(x[:, p]) for x in (entries, bounds, stamps)]
                assigned(vectors[:, p], [book[p] for book in history], *state)
                entries[:, p], bounds[:, p], stamps[:, p] = state
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], _binary(entries), _binary(bounds),
                 _binary(stamps)], ["row", "vector", "entries", "bounds", "stamps"])
    return run


def _sums(shape: tuple[int, int, int]):
    """Per task: the sum of the parts of each entry, component by component, and
    their number as one component more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch["vector"]).reshape(-1, shape[0], shape[2])
            entries = _rows(batch["entries"], np.uint8, shape[0])
            for p in range(shape[0]):
                total[p, :, -1] += np.bincount(entries[:, p], minlength=shape[1])
                for k in range(shape[2]):  # exact: a batch sums to less than 2**53
                    total[p, :, k] += np.bincount(
                        entries[:, p], vectors[:, p, k], shape[1]).astype(np.int64)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place, pa.int64()), pa.array(total.ravel()[place])], ["place", "total"])
    return run


def _errors(book: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch["vector"]).reshape(batch.num_rows, book.shape[0], -1)
            entries = _rows(batch["entries"], np.uint8, book.shape[0])
            error = np.zeros(len(vectors), np.int64)
            for p in range(book.shape[0]):
                error += ((vectors[:, p] - book[p][entries[:, p]]) ** 2).sum(axis=1)
            codes = ["".join(f"{e:02x}" for e in row) for row in entries.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(codes, pa.string()), pa.array(error)],
                ["row", "code", "error"])
    return run


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """The rows with a sound vector, as integers ``floor(scale * x)`` in ``vector``
    and the rest of the row in ``row``."""
    v = F.col(vector_col)
    sound = v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    rest = [c for c in vectors.columns if c != vector_col]
    return vectors.where(sound).select(
        F.struct(*rest).alias("row"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
               carry: tuple[str, ...] = (), parts: int = 8, entries: int = 16, rounds: int = 6,
               scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``id_col``, the columns of ``carry``, ``code`` and ``error`` for each
    vector, and the codebooks.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between the vector and its entries. The codebooks are an integer array
    ``(part, entry, component)``. They start as the parts of the ``entries``
    smallest ids; each round assigns every part to its nearest entry (ties: the
    first) and moves each entry to the mean of its parts, rounded down. An entry
    without parts stays.

    Left out are vectors that are null, empty, or hold null or non-finite
    components or such of 2**27 / ``scale`` and more, whose squares no longer
    fit. Rows that repeat an id count each; null ids come first. With fewer
    vectors than entries the codebooks are smaller; an empty table gives an empty
    result. All vectors must have one length, a multiple of ``parts``: anything
    else is an error.
    """
    if not 1 <= entries <= 256 or not 0 <= rounds < 256:
        raise ValueError("at most 256 entries and 255 rounds")
    whole = whole_vectors(vectors.select(id_col, *carry, vector_col), vector_col, scale)
    first = [r.vector for r in whole.orderBy(f"row.`{id_col}`", "vector").limit(entries).collect()]
    if not first:
        return whole.select("row.*", F.lit("").alias("code"),
                            F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), int)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"{size} components do not split into {parts} parts")
    book = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    fits = F.when(F.size("vector") == size, F.col("vector")).otherwise(
        F.raise_error(F.lit("vectors differ in length")).cast("array<int>"))
    state = whole.select("row", fits.alias("vector"),
                         F.lit(bytes(parts)).alias("entries"),
                         F.lit(np.full(parts, -np.inf).tobytes()).alias("bounds"),
                         F.lit(bytes(parts)).alias("stamps"))
    schema, history, kept = state.schema, [book], None
    for turn in range(rounds + 1):
        state = state.mapInArrow(_round(list(history)), schema)
        if turn == rounds:
            break
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        totals = np.zeros(book.shape[:2] + (book.shape[2] + 1,), object)
        sums = state.mapInArrow(_sums(book.shape), "place long, total long").groupBy(
            "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in sums.collect():
            totals.flat[row.place] = int(row.total)
        if kept is not None:
            kept.unpersist()
        kept, count = state, totals[:, :, -1:]
        means = totals[:, :, :-1] // np.maximum(count, 1)
        book = np.where(count > 0, means, book).astype(np.int64)
        history.append(book)
    coded = state.mapInArrow(_errors(book), T.StructType(
        [schema["row"], T.StructField("code", T.StringType()),
         T.StructField("error", T.LongType())])).select("row.*", "code", "error")
    coded = stored(coded, "codes")
    if kept is not None:
        kept.unpersist()
    return coded, book


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the stored embeddings, with the summed error of each label (null
    is a label too) and a digest of the codebooks that decode them."""
    codes, books = compressed(read_table(spark, root, "embeddings"), carry=("label",))
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    codes = codes.withColumn("group", F.struct("label"))
    sums = codes.groupBy("group").agg(F.sum("error").alias("label_error"),
                                      F.count("*").alias("n"))
    return join_groups(codes, sums, ["group"], "n", codes.count() // 1000).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
