"""Shared loading of stored tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table, spread over the cluster's cores when the files
    give fewer input splits than that (a small table stored as one row
    group would otherwise be scanned, filtered and pre-aggregated by a single
    task). Large tables already have enough splits and are left as read."""
    df = read_table(spark, root, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
