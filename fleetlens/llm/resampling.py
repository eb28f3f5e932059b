"""Draw the documents that are most like a target text, by hashed n-grams.

Every run of one or more words is a feature, counted in the bucket of its CRC-32.
Buckets that are more frequent in the target than in the corpus gain, others lose;
a document weighs the mean gain of its features, and fixed noise per document turns
the weights into a draw without replacement (Gumbel top-k).

A document is scanned once, with single spaces between its words: the running
CRC-32 is stored at the end of every word. The CRC of any n-gram follows from two of
these values. A CRC is linear over GF(2), so the text before the n-gram cancels when
its CRC, shifted by the n-gram's length, is added to the CRC at the n-gram's end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.storage import stored
from fleetlens.operators.order import running_total
from fleetlens.sources.tables import read_table

SPACE = 32
# Words are digits, letters a-z (A-Z count as these) and everything beyond ASCII.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)).lower()


def _shift_tables() -> np.ndarray:
    """``[k, i, b]``: what byte ``i`` of a CRC, if it is ``b``, adds to that CRC
    shifted by ``2**k`` zero bytes."""
    zero = crc32(b"\0")
    one = [crc32(b"\0", 1 << bit) ^ zero for bit in range(32)]
    tables = []
    for _ in range(40):
        table = np.zeros((4, 256), np.uint32)
        for i in range(4):
            for bit in range(8):
                table[i, 1 << bit:2 << bit] = table[i, :1 << bit] ^ np.uint32(one[8 * i + bit])
        tables.append(table)
        one = _through(table, np.array(one, np.uint32)).tolist()
    return np.stack(tables)


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255]
            ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC shifted by its number of bytes."""
    crcs, k = crcs.copy(), 0
    while (left := lengths >> k).any():
        odd = (left & 1).astype(bool)
        crcs[odd] = _through(SHIFTS[k], crcs[odd])
        k += 1
    return crcs


def prefix_crcs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The running CRC at the end of each word of the text, which is read with one
    space between words, and the length of each word in bytes."""
    text = text.translate(LETTERS)
    inside = np.frombuffer(b" " + text + b" ", np.uint8) != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    begins, ends = edges[:, 0], edges[:, 1]
    # Each later word is read together with the space before it.
    froms = begins - 1
    froms[:1] += 1
    view = memoryview(text)
    pieces = (view[a:b] for a, b in zip(froms, ends, strict=True))
    running = accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0)
    next(running)
    return np.fromiter(running, np.uint32, len(ends)), ends - begins


def ngram_crcs(text: bytes, longest: int) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``longest`` words, joined by one space."""
    ends, lengths = prefix_crcs(text)
    # The running CRC where each word begins, after the space: none before the first.
    before = shifted(ends[:-1], np.ones(len(ends[:-1]), np.int64)) ^ np.uint32(crc32(b" "))
    before = np.concatenate([np.zeros(min(1, len(ends)), np.uint32), before])
    upto = np.concatenate([[0], np.cumsum(lengths + 1)])
    found = []
    for n in range(1, min(longest, len(ends)) + 1):
        size = upto[n:] - upto[:-n] - 1
        found.append(ends[n - 1:] ^ shifted(before[:len(size)], size))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _bucketed(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, words = [], []
            for text in batch["text"]:
                crcs = ngram_crcs(text.as_py() or b"", longest)
                features.append((crcs % np.uint32(buckets)).astype(np.int32))
                # n words have n + (n - 1) + ... features, down to the longest run.
                words.append(_words(len(crcs), longest))
            ends = np.cumsum([0] + [len(f) for f in features])
            values = np.concatenate(features) if features else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(words, pa.int64()),
                 pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values)).cast(
                     pa.list_(pa.int32()))], ["id", "n_words", "buckets"])
    return run


def _words(features: int, longest: int) -> int:
    """How many words have this many runs of up to ``longest`` words."""
    full = longest * (longest + 1) // 2
    if features >= full:
        return (features - full) // longest + longest
    return (math.isqrt(8 * features + 1) - 1) // 2


def features(docs: DataFrame, longest: int, buckets: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id, n_words, buckets``: the bucket of every feature of each whole text."""
    rows = docs.select(F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()),
                           T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_bucketed(longest, buckets), schema)


def _counts(table: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket: ``buckets`` numbers, however many rows."""
    counts = np.zeros(buckets)
    for row in table.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row.bucket] = row["count"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of a nat each: how much likelier a bucket is in the target."""
    size = len(corpus)
    ratio = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def _weighed(gain: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = gain[batch["buckets"].flatten().to_numpy()]
            sizes = batch["buckets"].value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            sums = np.concatenate([[0], np.cumsum(values)])
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], pa.array(sizes), pa.array(weights)],
                ["id", "n_words", "n_features", "weight"])
    return run


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
              longest: int = 2, buckets: int = 10_000, seed: int = 2024,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which numbers the drawn documents from 1 and is null for others.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores; ties go to the smaller id. ``target`` needs only
    ``text_col``. Null and empty texts have no features, weight 0, and are never
    drawn. Rows that repeat an id have the same noise, and each counts; a null id has
    noise too. Without target texts, rare words gain. An empty table gives an empty
    result; other columns are ignored.
    """
    table = stored(features(docs, longest, buckets, id_col, text_col), "features")
    wanted = features(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")),
                      longest, buckets, "id")
    gain = gains(_counts(table, buckets), _counts(wanted, buckets))
    schema = T.StructType([table.schema["id"]] + [
        T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = table.mapInArrow(_weighed(gain), schema).withColumn("score", F.col("weight") + noise)
    scored = stored(scored, "scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    # Equal rows are counted together, then numbered one after the other.
    names = ["id", "n_words", "n_features", "weight", "score"]
    kinds = scored.groupBy(*names).agg(F.count("*").alias("n")).withColumn(
        "late", F.when(able, 0).otherwise(1)).withColumn("low", -F.col("score"))
    placed = running_total(kinds, [], ["late", "low", "id", "n_features"], "n").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    place = F.col("before") + F.col("copy")
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(able & (place <= drawn), place).alias("rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the stored documents, drawn by their likeness to the benchmark."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                     longest=1)
