"""Even shards that each carry the whole table's mixture of sources.

Proportional stratified interleaving, in SQL functions alone: rows are
shuffled by a seeded hash and ranked within their source; a row's fractional
rank is its place between 0 and 1 in its source. Sorting by fractional rank
interleaves the sources in proportion, so any run of rows is a fair sample,
and the shards are equal cuts of that order.

No source is ever ranked in one task: ranks are counted inside cells of the
shuffled order, and the rows of earlier cells are added. Cells and rows in a
cell both grow with the square root of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.sources.tables import read_table


def _ranked(rows: DataFrame, group: list[str], place: Column, order: list[str],
            name: str) -> DataFrame:
    """Add ``name``: the rank from 0 by ``place`` (0 to 1), then ``order``,
    within ``group``, whose row count is in ``n``."""
    rows = rows.withColumn("cell", F.floor(place * F.ceil(F.sqrt("n"))))
    before = Window.partitionBy(*group).orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = rows.groupBy(*group, "cell").agg(F.count("*").alias("in_cell")).select(
        *[F.col(g).alias(f"of_{g}") for g in group], F.col("cell").alias("of_cell"),
        F.coalesce(F.sum("in_cell").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(*group, "cell").orderBy(*order)
    same = F.col("cell") == F.col("of_cell")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return rows.withColumn("inside", F.row_number().over(inside)).join(cells, same).withColumn(
        name, F.col("earlier") + F.col("inside") - 1).drop(
        "cell", "inside", "of_cell", "earlier", *[f"of_{g}" for g in group])


def even_shards(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, ``size`` (UTF-8 bytes of its text and
    one), ``text_crc32``, ``law`` (``rows``: shards differ by one row at most),
    ``shard``, ``slot`` (gapless position in the shard) and ``grown_shard``
    (null: this law deals all rows anew for another number of shards).

    Each shard's share of a source differs from the whole table's by a few
    rows. Null texts count as empty; a null source is a source of its own; rows
    that repeat an id are dealt one by one. Other columns are ignored; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw")), "rows")
    total = rows.count()
    counts = rows.groupBy(F.col("source").alias("of_source")).agg(F.count("*").alias("n"))
    rows = rows.join(counts, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    place = F.col("draw") / F.lit(2.0 ** 64) + 0.5
    rows = _ranked(rows, ["source"], place, ["draw", "id", "crc", "size"], "rank")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("n"))
    rows = rows.withColumn("n", F.lit(total))
    rows = _ranked(rows, [], F.col("fraction"), ["fraction", "source", "rank"], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    begins = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("position") - begins).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents in eight shards."""
    return even_shards(read_table(spark, root, "documents"), shards=8)
