"""Exact duplicates: static binary-fuse filters per immutable snapshot.

A snapshot is a batch of documents that no longer changes. Its distinct
digests lie in buckets, each with a binary-fuse filter: three 16-bit cells a
key, about 18 bits a key, which never miss a key and let a stranger pass once
in 65,536. A new batch is grouped by itself first; only those of its digests
that pass the filter meet the snapshot's exact buckets, where all 32 bytes of
the digest and the text's length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.llm.texts import mix
from fleetlens.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKET_KEYS = 200_000


class FuseFilter:
    """A static three-way binary-fuse filter over distinct 64-bit keys."""

    def __init__(self, seed: int, segment: int, segments: int, cells: np.ndarray):
        self.seed, self.segment, self.segments, self.cells = seed, segment, segments, cells

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        segments = max(1, int(np.ceil(room / segment)) - 2)
        for seed in range(1, 1000):
            made = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint16))
            if made._fill(keys):
                return made
        raise RuntimeError("no filter found for the keys")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three cells in neighbouring segments and the fingerprint."""
        h = mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))
        first = ((h >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        inside = np.uint64(self.segment - 1)
        places = np.stack([first,
                           (first + np.uint64(self.segment)) ^ ((h >> np.uint64(18)) & inside),
                           (first + np.uint64(2 * self.segment)) ^ (h & inside)])
        return places.astype(np.int64), (mix(h) & np.uint64(0xFFFF)).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel all keys that have a cell to themselves, again and again, then
        set those cells in reverse order."""
        places, prints = self._places(keys)
        size, number = len(self.cells), np.arange(len(keys))
        count = np.bincount(places.ravel(), minlength=size)
        inside = np.zeros(size, np.int64)
        for row in places:
            np.bitwise_xor.at(inside, row, number)
        order, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            key, at = np.unique(inside[alone], return_index=True)
            order.append((key, alone[at]))
            touched = places[:, key]
            for row in touched:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(inside, row, key)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(key) for key, _ in order) < len(keys):
            return False
        for key, cell in reversed(order):
            self.cells[cell] = 0
            a, b, c = places[:, key]
            self.cells[cell] = prints[key] ^ self.cells[a] ^ self.cells[b] ^ self.cells[c]
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        (a, b, c), prints = self._places(keys)
        return prints == self.cells[a] ^ self.cells[b] ^ self.cells[c]

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment, self.segments], "<u8").tobytes() + \
            self.cells.astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment, segments = np.frombuffer(data[:24], "<u8").tolist()
        return cls(seed, segment, segments, np.frombuffer(data[24:], "<u2"))


def _keys(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([int.from_bytes(x[8:16], "little") for x in column.to_pylist()], np.uint64)


def _build(group: pa.Table) -> pa.Table:
    made = FuseFilter.build(_keys(group["digest"]))
    return pa.table({"bucket": group["bucket"][:1], "filter": [made.to_bytes()]},
                    pa.schema([("bucket", pa.int32()), ("filter", pa.binary())]))


def _screen(batch: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not batch.num_rows:
        return batch.slice(0, 0)
    known = FuseFilter.from_bytes(filters["filter"][0].as_py())
    return batch.filter(pa.array(known.contains(_keys(batch["digest"]))))


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, digest, n_bytes, n_chars``: the SHA-256 of each whole text without
    its ASCII white space, that text's bytes, and the original's code points."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.length(text).alias("n_chars"),
                       bare.alias("bare")).select(
        "id", F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("n_bytes"), "n_chars")


def grouped(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per digest of a batch: its best document and its size."""
    best = F.max(F.struct("n_chars", (-F.col("id")).alias("order")))
    return rows.groupBy("digest", "n_bytes").agg(
        best.alias("best"), F.count("*").alias("n")).withColumn(
        "bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """``bucket, filter``: a binary-fuse filter for each bucket of digests."""
    return snapshot.select("bucket", "digest").groupBy("bucket").applyInArrow(
        _build, "bucket int, filter binary")


def known_digests(batch: DataFrame, snapshot: DataFrame, filters: DataFrame) -> DataFrame:
    """The batch's groups that the snapshot also has, with the better document
    of both and the sum of their sizes. Only groups that pass the snapshot's
    filters are looked up in its exact buckets."""
    passed = batch.select("bucket", "digest", "n_bytes", "best", "n").groupBy("bucket").cogroup(
        filters.groupBy("bucket")).applyInArrow(
        _screen, batch.select("bucket", "digest", "n_bytes", "best", "n").schema)
    old = snapshot.select("digest", "n_bytes", F.col("best").alias("old_best"),
                          F.col("n").alias("old_n"))
    return passed.join(old, ["digest", "n_bytes"]).select(
        "digest", "n_bytes", F.greatest("best", "old_best").alias("all_best"),
        (F.col("n") + F.col("old_n")).alias("all_n"))


def exact_duplicates(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document of both tables: ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after deleting white space; of
    equal texts the one with most code points stays, then the smallest id.
    Null texts count as empty, and all empty texts are equal. Rows that repeat
    an id count each; a row with a null id stays only among null ids. Either
    table may be empty; other columns are ignored.
    """
    rows = stored(digests(snapshot, id_col, text_col).withColumn("new", F.lit(False)).unionByName(
        digests(batch, id_col, text_col).withColumn("new", F.lit(True))), "digests")
    buckets = max(rows.sparkSession.sparkContext.defaultParallelism,
                  rows.count() // BUCKET_KEYS + 1)
    old = stored(grouped(rows.where("not new"), buckets), "snapshot")
    new = stored(grouped(rows.where("new"), buckets), "batch")
    both = known_digests(new, old, snapshot_filters(old))
    groups = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    groups = groups.join(both, ["digest", "n_bytes"], "left").select(
        "digest", "n_bytes", "new", F.coalesce("all_best", "best").alias("best"),
        F.coalesce("all_n", "n").alias("group_size"))
    keep = -F.col("best.order")
    return rows.select("id", "digest", "n_bytes", "new").join(
        groups, ["digest", "n_bytes", "new"]).select(
        F.col("id").alias(id_col), keep.alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Equal texts among the stored documents, loaded in two batches: half of
    the ids form the snapshot, and the other half is screened against it."""
    docs = read_table(spark, root, "documents")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return exact_duplicates(docs.where(first), docs.where(~first))
