"""Intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_folder


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared folder and return
    the table read back. Later steps neither recompute it nor depend on the
    executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose integer ``column`` is among the ids of a one-column table,
    and a few others: a filter to put before a join that would otherwise move
    rows it then drops. The ids' hashes are kept in a bitmap of eight bits an
    id, 64 MB at most, so what is broadcast is bounded at any size."""
    blocks = min(1 << 14, ids.count() * 8 // 32768 + 1)
    name = ids.columns[0]

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64(F.col(of).cast("long")), F.lit(blocks * 32768))

    bits = ids.select(place(name).alias("place")).groupBy(
        F.floor(F.col("place") / 32768).alias("block")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    at = place(column) % 32768
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    flag = F.expr("shiftright(byte, cast(place % 8 as int)) & 1") == 1
    return df.withColumn("block", F.floor(place(column) / 32768)).join(
        F.broadcast(bits), "block").withColumn("byte", byte.cast("int")).withColumn(
        "place", at).where(flag).select(df.columns)


def crc_mod(column: str, n: int) -> Column:
    """``crc32`` of the id as text, modulo ``n``: the fixed held-out split."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n
