"""Jobs over the annual emission publication: a single large sheet with a
three-row merged header, one row per ship and reporting period.

Each job takes ``(spark, root)`` plus optional ``file_path``/``sheet_idx``
of the publication inside ``sheet_rows``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import publication as P
from fleetlens.operators.quantiles import exact_quantiles
from fleetlens.plans.common import load
from fleetlens.session import run_folder
from fleetlens.sources.tables import write_table

PUBLICATION = "landing/publications/annual-emission-publication.xlsx"

# Column searches used on the publication (case-insensitive, anywhere in the name).
SEARCH_PATTERNS = {"imo": r"\bIMO\b", "ship_name": r"Ship name|Name of ship",
                   "company": r"Company", "verifier": r"Verifier"}
PANEL_PATTERNS = {"imo": r"\bIMO\b", "name": r"Ship name|Name of ship", "type": r"Ship type",
                  "year": r"Reporting period", "fuel": r"Fuel", "co2": r"CO₂|CO2",
                  "km": r"Distance", "company": r"Company"}


class Publication:
    """The publication sheet with its layout computed once."""

    def __init__(self, spark: SparkSession, root: str, file_path: str = PUBLICATION,
                 sheet_idx: int = 0):
        self.spark = spark
        # The sheet is read by the layout aggregates and by every cell view and
        # snapshot: read it from storage once and keep it (spilling to disk).
        self.sheet = P.sheet_of(load(spark, root, "sheet_rows"), file_path, sheet_idx).persist(
            StorageLevel.MEMORY_AND_DISK)
        self.layout = P.build_layout(self.sheet)
        self.rows = P.data_rows(self.sheet, self.layout.width)

    def cells(self, columns: list[int] | None = None) -> DataFrame:
        return P.long_cells(self.rows, self.layout, columns)

    def numeric_cells(self) -> DataFrame:
        return self.cells(sorted(self.layout.numeric))

    def text_columns(self) -> list[int]:
        return [i for i in self.layout.kept if i not in self.layout.numeric]


def _pub(spark, root, file_path=PUBLICATION, sheet_idx=0) -> Publication:
    return Publication(spark, root, file_path, sheet_idx)


# ------------------------------------------------------------------ headers

def header_flatten(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                   sheet_idx: int = 0) -> DataFrame:
    """Flattened three-row header: levels and joined name per column."""
    sheet = P.sheet_of(load(spark, root, "sheet_rows"), file_path, sheet_idx)
    width = sheet.agg(F.max(F.size("cells"))).first()[0] or 0
    return P.flatten_headers(sheet, width)


def header_dedupe(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                  sheet_idx: int = 0) -> DataFrame:
    """Unique, non-blank column names, left to right."""
    return P.dedupe_names(header_flatten(spark, root, file_path, sheet_idx))


def column_search(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                  patterns: dict[str, str] | None = None) -> DataFrame:
    """Columns matching each pattern, with the first hit flagged."""
    names = [r["unique_name"] for r in
             header_dedupe(spark, root, file_path).orderBy("col_idx").collect()]
    hits = P.search_columns(names, patterns or SEARCH_PATTERNS)
    return spark.createDataFrame(
        hits, "pattern_name string, col_idx int, column_name string, is_first boolean")


# ------------------------------------------------------------- cleaning

def drop_empty(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Kept columns with their non-null counts over kept rows."""
    lay = _pub(spark, root, file_path).layout
    rows = [(i, lay.name(i), lay.non_null[i], lay.kept_rows) for i in lay.kept]
    return spark.createDataFrame(
        rows, "col_idx int, column_name string, non_null bigint, kept_rows bigint")


def normalize_missing(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Every kept cell with its raw and normalised text."""
    return _pub(spark, root, file_path).cells().select("row_idx", "col_idx", "raw", "value")


def infer_numeric_columns(spark: SparkSession, root: str,
                          file_path: str = PUBLICATION) -> DataFrame:
    """Share of parsing sample cells per kept column and whether it is numeric."""
    lay = _pub(spark, root, file_path).layout
    rows = [(lay.name(i), float(lay.shares[i]), i in lay.numeric) for i in lay.kept]
    return spark.createDataFrame(rows, "column_name string, share double, is_numeric boolean")


def coerce_numeric(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Numbers of the numeric columns' cells."""
    return _pub(spark, root, file_path).numeric_cells().select(
        "row_idx", "column_name", "value", "number")


def audit_frame(numeric_cells: DataFrame, per_column: int = 20) -> DataFrame:
    """The first ``per_column`` failed conversions per column by row."""
    failed = numeric_cells.where(F.col("value").isNotNull() & F.col("number").isNull())
    w = Window.partitionBy("column_name").orderBy("row_idx")
    return (failed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_column)
            .select("column_name", "row_idx", F.col("value").alias("raw")))


def coercion_audit(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    return audit_frame(_pub(spark, root, file_path).numeric_cells())


def impute_median(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Exact median of each numeric column and how many nulls it fills.

    The median comes from sketch-guided selection, so no task gathers a
    whole column even when the sheet is very large.
    """
    cells = _pub(spark, root, file_path).numeric_cells()
    nulls = cells.groupBy("column_name").agg(F.count_if(F.col("number").isNull()).alias("_nulls"))
    medians = exact_quantiles(cells, "number", [0.5], ["column_name"]).select(
        "column_name", F.col("quantiles")[0].alias("median"))
    out = nulls.join(medians, "column_name", "left")
    return out.select("column_name", "median",
                      F.when(F.col("median").isNotNull(), F.col("_nulls"))
                      .otherwise(F.lit(0)).cast("long").alias("n_filled"))


def impute_mode(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Most frequent value of each text column (ties: smallest text).

    Values are counted with a grouped aggregate, and the winner per column is
    a ``min`` over ``(-count, value)``: both steps pre-aggregate on the map
    side, so a column with many distinct values is never gathered in one task.
    """
    pub = _pub(spark, root, file_path)
    cells = pub.cells(pub.text_columns())
    counts = (cells.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))
    nulls = cells.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("_nulls"))
    joined = nulls.join(best, "column_name", "left")
    return joined.select("column_name", F.col("b.value").alias("mode"),
                         F.when(F.col("b").isNotNull(), F.col("_nulls")).otherwise(F.lit(0))
                         .cast("long").alias("n_filled"))


def null_profile(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                 top: int = 15) -> DataFrame:
    """Columns with the highest share of missing cleaned values."""
    pub = _pub(spark, root, file_path)
    cells = pub.cells()
    missing = F.when(F.col("col_idx").isin(*sorted(pub.layout.numeric)) if pub.layout.numeric
                     else F.lit(False), F.col("number").isNull()).otherwise(F.col("value").isNull())
    shares = cells.groupBy("column_name").agg(
        (F.sum(missing.cast("long")) / F.lit(max(pub.layout.kept_rows, 1))).alias("null_share"))
    return shares.orderBy(F.desc("null_share"), "column_name").limit(top)


def column_groups(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                  top: int = 20, examples: int = 12) -> DataFrame:
    """Largest groups of kept columns by top header level."""
    lay = _pub(spark, root, file_path).layout
    cols = spark.createDataFrame([(i, lay.name(i), P.group_of(lay.name(i))) for i in lay.kept],
                                 "col_idx int, name string, group string")
    grouped = cols.groupBy("group").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.slice(F.transform(F.sort_array(F.collect_list(F.struct("col_idx", "name"))),
                            lambda x: x["name"]), 1, examples).alias("examples"))
    w = Window.orderBy(F.desc("n_columns"), "group")
    return (grouped.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top).select("rank", "group", "n_columns", "examples"))


# --------------------------------------------------------- clean tables

def clean_cells(pub: Publication) -> DataFrame:
    cells = pub.cells()
    return cells.select("row_idx", "column_name", F.col("value").alias("text"), "number")


def _imo(pub: Publication) -> tuple[DataFrame, int]:
    """Rows with ``imo_number`` (whole-number text of the IMO column)."""
    lay = pub.layout
    imo = P.first_hit(lay.names, SEARCH_PATTERNS["imo"])
    if imo is None:
        raise ValueError("the publication has no IMO column")
    raw = P.normalize_missing(P._cell(imo))
    x = P.coerce_number(raw) if imo in lay.numeric else P.decimal_number(raw)
    return pub.rows.withColumn("imo_number", P.whole_number_text(x)), imo


def vessel_frame(pub: Publication) -> DataFrame:
    """One ship name per IMO number: the name on its first row."""
    rows, _ = _imo(pub)
    name_col = P.first_hit(pub.layout.names, SEARCH_PATTERNS["ship_name"])
    name = (P.normalize_missing(P._cell(name_col)) if name_col is not None
            else F.lit(None).cast("string"))
    first = (rows.where(F.col("imo_number").isNotNull())
             .groupBy("imo_number").agg(F.min(F.struct("row_idx", name.alias("n"))).alias("f")))
    return first.select("imo_number", F.col("f.n").alias("ship_name"))


def entity_dimension(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    return vessel_frame(_pub(spark, root, file_path))


def company_frame(pub: Publication, group: str = "company") -> DataFrame:
    """Each ship row's company columns as a map from column name to text."""
    rows, _ = _imo(pub)
    lay = pub.layout
    cols = [i for i in lay.kept if P.group_of(lay.name(i)).lower() == group.lower()]
    entries = [F.struct(F.lit(lay.name(i)), P.normalize_missing(P._cell(i))) for i in cols]
    company = (F.map_from_entries(F.array(*entries)) if entries
               else F.create_map().cast("map<string,string>"))
    return (rows.where(F.col("imo_number").isNotNull())
            .select("row_idx", "imo_number", company.alias("company")))


def group_view(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    return company_frame(_pub(spark, root, file_path))


def panel_frame(pub: Publication) -> DataFrame:
    """Panel rows of the publication, one per ship and reporting period."""
    lay = pub.layout
    hit = {k: P.first_hit(lay.names, p) for k, p in PANEL_PATTERNS.items()}
    rows, _ = _imo(pub)

    def text(key):
        i = hit[key]
        return P.normalize_missing(P._cell(i)) if i is not None else F.lit(None).cast("string")

    def number(key):
        i = hit[key]
        if i is None or i not in lay.numeric:
            return F.lit(None).cast("double")
        return P.coerce_number(P.normalize_missing(P._cell(i)))

    year_i = hit["year"]
    year_x = (P.coerce_number(text("year")) if year_i in lay.numeric
              else P.decimal_number(text("year")))
    panel = rows.select(
        "row_idx", F.col("imo_number").alias("entity_id"),
        F.when(year_x == F.floor(year_x), year_x.try_cast("int")).alias("year"),
        text("name").alias("entity_name"), P.strip_ws(text("company")).alias("operator_id"),
        F.lower(P.strip_ws(text("type"))).alias("type"),
        number("fuel").alias("fuel"), number("co2").alias("co2"), number("km").alias("km"))
    panel = panel.where(F.col("entity_id").isNotNull() & F.col("year").isNotNull())
    latest = panel.groupBy("entity_id", "year").agg(F.max(F.struct(
        "row_idx", "entity_name", "operator_id", "type", "fuel", "co2", "km")).alias("v"))
    return latest.select("entity_id", "year", "v.entity_name", "v.operator_id", "v.type",
                         "v.fuel", "v.co2", "v.km")


def publication_to_panel(spark: SparkSession, root: str,
                         file_path: str = PUBLICATION) -> DataFrame:
    return panel_frame(_pub(spark, root, file_path))


def write_snapshots(pub: Publication, out_dir: str) -> dict[str, str]:
    """Write the raw flattened, cleaned, vessel and company tables and the
    coercion audit as Parquet under ``out_dir``; return their paths."""
    paths = {name: f"{out_dir}/{name}" for name in
             ("raw_flat", "cleaned", "vessels", "companies", "coercion_audit")}
    write_table(P.wide_cells(pub.rows, pub.layout, "raw"), paths["raw_flat"])
    write_table(P.wide_cells(pub.rows, pub.layout, "clean"), paths["cleaned"])
    write_table(vessel_frame(pub), paths["vessels"])
    write_table(company_frame(pub), paths["companies"])
    write_table(audit_frame(pub.numeric_cells()), paths["coercion_audit"])
    return paths


def clean_publication(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                      out_dir: str | None = None) -> DataFrame:
    """Clean long-form cells of the publication; snapshots are written too."""
    pub = _pub(spark, root, file_path)
    write_snapshots(pub, out_dir or run_folder(spark, "publication"))
    return clean_cells(pub)


def parquet_snapshot(spark: SparkSession, root: str, file_path: str = PUBLICATION,
                     out_dir: str | None = None) -> DataFrame:
    """Write the publication snapshots and report each table's row count as
    read back from Parquet."""
    pub = _pub(spark, root, file_path)
    paths = write_snapshots(pub, out_dir or run_folder(spark, "snapshot"))
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table"), F.lit(p).alias("path"))
             for name, p in paths.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table", "path").agg(F.count(F.lit(1)).alias("rows"))


def publication_peer_benchmark(spark: SparkSession, root: str, file_path: str = PUBLICATION) -> DataFrame:
    """Ships of the publication against their peers: CO2 per distance
    percentile, z-score and rank within ship type and reporting period.

    Uses the publication in panel form, keeps ship-periods with positive fuel
    and distance, and scores them with the same skew-safe peer statistics as
    the fleet panel (distance stays in the publication's unit).
    """
    from fleetlens.operators import peers

    panel = panel_frame(_pub(spark, root, file_path))
    kept = panel.where((F.col("km") > 0) & (F.col("fuel") > 0)).withColumn(
        "co2_per_km", F.try_divide(F.col("co2"), F.col("km")))
    scored = peers.with_peer_scores(kept, keys=["type", "year"],
                                    rank_out="rank_in_type")
    return scored.select("entity_id", "year", "type", "operator_id", "co2_per_km",
                         "percentile_co2", "zscore_co2", "rank_in_type")
