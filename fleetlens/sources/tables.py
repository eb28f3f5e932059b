"""Reading and writing the stored tables as Parquet.

Every table lives in one folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Tables that jobs fill are named in the session's catalogue:
``replace_table`` writes the new rows to a folder of their own and then points the
name to it. Readers see the old rows or the new ones, never a mixture, and a failed
run changes nothing. Earlier folders stay until the operator of the cluster clears
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.session import run_folder

ENTITY_YEAR_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("operator_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("fuel", T.DoubleType()),
    T.StructField("co2", T.DoubleType()),
    T.StructField("km", T.DoubleType()),
    T.StructField("voluntary_a", T.DoubleType()),
    T.StructField("voluntary_b", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

UPLOAD_LOG_SCHEMA = T.StructType([
    T.StructField("filepath", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("rows_ingested", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

REPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # absent path: analysis error from the reader
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Make the catalogue table ``name`` exactly these rows, creating it if need be,
    and return it. A table that keeps its own files is refused: it is not one of
    these, and dropping it would delete them."""
    spark = rows.sparkSession
    if "." not in name:
        name = f"{spark.catalog.currentDatabase()}.{name}"
    known = spark.catalog.tableExists(name)
    if known and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not a table that jobs replace")
    folder = run_folder(spark, name)
    rows.write.parquet(folder)
    if known and spark.table(name).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        # Only the name goes; the files of an external table stay.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def empty_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The catalogue table ``name`` without rows, with the columns of ``schema``."""
    return replace_table(spark.createDataFrame([], schema), name)
