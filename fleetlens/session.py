"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    return root.rstrip("/") if root else None


def output_root(spark: SparkSession) -> str:
    """Where jobs write the tables they produce when no folder is given: the
    checkpoint folder, else the session's warehouse folder (both are shared
    locations on a configured cluster)."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables under ``output_root``."""
    return f"{output_root(spark)}/fleetlens-{name}-{uuid.uuid4().hex[:12]}"


def compute_once(df):
    """Compute ``df`` once: write it as Parquet in a fresh folder and return the
    table read back. Small results take few files, and later plans know their size."""
    path = run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The frame is persisted first so that writing the checkpoint files reuses
    the computed partitions instead of running the plan a second time. Later
    plans start from the checkpoint files: they stay short (cheap to plan and
    re-optimize) and survive the loss of the executors that computed them.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_root(df.sparkSession) is None:
        # Without a checkpoint folder the persisted copy is the best available:
        # lost partitions are recomputed from lineage.
        kept.count()
        return kept
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
