"""The annual panel: current versions, sanity filter and intensities.

The stored panel ``entity_year`` may hold several versions of a vehicle-year
(restatements and exact repeats). The *current panel* keeps one row per
``(entity_id, year)``: the latest ``updated_at``, then the latest
``created_at``. It is computed with a plain grouped ``max`` over a struct,
which Spark pre-aggregates on the map side, so even a key repeated millions
of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null, positive, text_nan_to_null

KEY = ["entity_id", "year"]
PANEL_COLUMNS = ["entity_id", "year", "operator_id", "type", "size", "age",
                 "fuel", "co2", "km"]
MEASURES = ["size", "fuel", "co2", "km"]
VALUE_COLUMNS = ["operator_id", "type", "size", "age", "fuel", "co2", "km",
                 "voluntary_a", "voluntary_b"]


def latest_versions(entity_year: DataFrame) -> DataFrame:
    """Per ``(entity_id, year)``: ``_v``, the latest version as a struct, and
    ``n_versions``. Versions order by ``updated_at``, then ``created_at``;
    the remaining fields only break ties between exact repeats, so the
    result is deterministic. Comparing two ``_v`` values tells which version
    wins."""
    present = [c for c in VALUE_COLUMNS if c in entity_year.columns]
    version = F.struct(F.col("updated_at"), F.col("created_at"),
                       *[F.col(c) for c in present])
    return (entity_year
            .groupBy(*KEY)
            .agg(F.max(version).alias("_v"), F.count(F.lit(1)).alias("n_versions")))


def unpack_version(df: DataFrame, version: str = "_v") -> list:
    """Columns of a version struct, named as in the stored panel."""
    fields = df.schema[version].dataType.fieldNames()
    return [F.col(f"{version}.{c}").alias(c) for c in fields]


def current_panel(entity_year: DataFrame) -> DataFrame:
    """One row per ``(entity_id, year)``, the most recently updated version.

    Adds ``n_versions``: how many stored rows had that key.
    """
    latest = latest_versions(entity_year)
    return latest.select(*KEY, *unpack_version(latest), "n_versions")


def sanity_filter(panel: DataFrame) -> DataFrame:
    """Keep rows with positive distance and fuel; null or NaN drops a row."""
    return panel.where(positive("km") & positive("fuel"))


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """NaN measures and the stored text 'nan' in type and operator as null."""
    out = df
    for c in MEASURES + ["voluntary_a", "voluntary_b"]:
        if c in df.columns:
            out = out.withColumn(c, nan_to_null(c))
    for c in ("type", "operator_id"):
        if c in df.columns:
            out = out.withColumn(c, text_nan_to_null(c))
    return out


def with_intensity(df: DataFrame) -> DataFrame:
    """``fuel_per_km`` and ``co2_per_km``; null when an input is null or NaN."""
    km = nan_to_null("km")
    return (df
            .withColumn("fuel_per_km", F.try_divide(nan_to_null("fuel"), km))
            .withColumn("co2_per_km", F.try_divide(nan_to_null("co2"), km)))


def kept_panel(entity_year: DataFrame) -> DataFrame:
    """Current panel after the sanity filter, with raw stored values."""
    return sanity_filter(current_panel(entity_year))


def analysis_base(entity_year: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows every peer statistic starts from.

    Current panel, sanity filter, missing values normalised, intensities
    added. Only the key, ``columns`` (default: all nine panel columns) and
    the measures the filter and intensities need are read, so the Parquet
    scan reads nothing else.
    """
    wanted = PANEL_COLUMNS if columns is None else columns
    keep = [c for c in PANEL_COLUMNS if c in KEY or c in wanted or c in ("fuel", "co2", "km")]
    cols = [c for c in keep + ["updated_at", "created_at"] if c in entity_year.columns]
    base = kept_panel(entity_year.select(*cols))
    return with_intensity(normalize_missing_values(base.select(*keep)))
