"""Cleaning a published emission report sheet with a multi-row header.

The sheet arrives as decoded rows. Column-level decisions -- the flattened
header names, which columns and rows are empty, which columns are numeric --
are small (one value per column) and are computed by Spark aggregates and
brought to the driver as a ``SheetLayout``. Every cell-level step is then a
column expression over the distributed rows, so the work on cells grows with
the sheet while the driver only ever holds one entry per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.aliases import (COERCED_MISSING_TOKENS, NUMERIC_SENTINELS,
                                         READER_MISSING_TOKENS, STRIPPED_MISSING_TOKENS)
from fleetlens.functions.columns import DECIMAL_PATTERN, decimal_number, strip_ws

FILE = "file_path"
JOIN = " | "


# ------------------------------------------------------------------ headers

def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def clean_token(c: Column) -> Column:
    """Runs of white space become one space, trimmed; 'unnamed:' tokens and
    nulls become empty text."""
    t = strip_ws(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.when(c.isNull() | F.lower(t).startswith("unnamed:"), F.lit("")).otherwise(t)


def flatten_headers(sheet: DataFrame, width: int, header_rows: tuple[int, ...] = (0, 1, 2)
                    ) -> DataFrame:
    """One row per column: ``col_idx, levels, name``.

    Each header row is filled rightwards on its own (a blank cell takes the
    nearest non-blank value to its left), tokens are cleaned, and the
    non-blank tokens are joined with ' | '.
    """
    rows = sheet.where(F.col("row_idx").isin(*header_rows))
    cells = rows.select("row_idx", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("col_idx"),
                        "cells").select(
        "row_idx", F.col("col_idx").cast("int"),
        F.try_element_at("cells", F.col("col_idx") + 1).alias("raw"))
    left = Window.partitionBy("row_idx").orderBy("col_idx").rowsBetween(
        Window.unboundedPreceding, 0)
    filled = cells.withColumn("filled", F.last(F.when(~_blank(F.col("raw")), F.col("raw")),
                                               ignorenulls=True).over(left))
    tokens = filled.withColumn("token", clean_token(F.col("filled")))
    # Header rows with no row at all still contribute an empty level.
    level_of = F.create_map(*[x for i, r in enumerate(header_rows) for x in (F.lit(r), F.lit(i))])
    per_col = tokens.groupBy("col_idx").agg(F.map_from_entries(F.collect_list(F.struct(
        F.element_at(level_of, F.col("row_idx")), F.col("token")))).alias("_lv"))
    levels = F.array(*[F.coalesce(F.element_at("_lv", F.lit(i)), F.lit(""))
                       for i in range(len(header_rows))])
    out = per_col.select("col_idx", levels.alias("levels"))
    return out.select("col_idx", "levels",
                      F.concat_ws(JOIN, F.filter("levels", lambda x: x != "")).alias("name"))


def dedupe_names(names: DataFrame) -> DataFrame:
    """Empty names become 'col'; the k-th repeat of a name (k >= 2) becomes
    name + '__' + k, left to right."""
    base = F.when(F.col("name") == "", F.lit("col")).otherwise(F.col("name"))
    w = Window.partitionBy("_base").orderBy("col_idx")
    k = F.row_number().over(w)
    return (names.withColumn("_base", base)
            .select("col_idx", F.when(k == 1, F.col("_base"))
                    .otherwise(F.concat(F.col("_base"), F.lit("__"), k.cast("string")))
                    .alias("unique_name")))


# ------------------------------------------------------------ cell cleaning

def normalize_missing(raw: Column) -> Column:
    """Null for reader missing tokens, or texts that strip to a missing token;
    else the text stripped of leading and trailing white space."""
    stripped = strip_ws(raw)
    return (F.when(raw.isNull() | raw.isin(*READER_MISSING_TOKENS)
                   | stripped.isin(*STRIPPED_MISSING_TOKENS), F.lit(None).cast("string"))
            .otherwise(stripped))


def coerce_number(value: Column) -> Column:
    """Number of a normalised cell: error sentinels are null, commas are
    dropped, then a plain decimal text is parsed."""
    cleaned = strip_ws(F.regexp_replace(value, ",", ""))
    return F.when(~value.isin(*NUMERIC_SENTINELS) & ~cleaned.isin(*COERCED_MISSING_TOKENS),
                  decimal_number(cleaned, strip=False))


def sample_parses(raw: Column) -> Column:
    """A raw sample cell parses as a number (sentinels out, commas kept)."""
    return (~raw.isin(*NUMERIC_SENTINELS) & strip_ws(raw).rlike(DECIMAL_PATTERN)).cast("int")


# ----------------------------------------------------------------- layout

@dataclass
class SheetLayout:
    """Column-level facts of one sheet (one entry per column)."""
    width: int
    names: list[str]                      # unique name per column
    kept: list[int] = field(default_factory=list)
    non_null: dict[int, int] = field(default_factory=dict)
    kept_rows: int = 0
    shares: dict[int, float] = field(default_factory=dict)
    numeric: set[int] = field(default_factory=set)

    def name(self, i: int) -> str:
        return self.names[i]


def sheet_of(sheet_rows: DataFrame, file_path: str, sheet_idx: int = 0) -> DataFrame:
    return sheet_rows.where((F.col(FILE) == file_path) & (F.col("sheet_idx") == sheet_idx))


def _cell(i: int) -> Column:
    return F.try_element_at("cells", F.lit(i + 1))


def data_rows(sheet: DataFrame, width: int, data_start: int = 3) -> DataFrame:
    """Data rows with at least one non-null cell within the sheet width."""
    rows = sheet.where(F.col("row_idx") >= data_start)
    return rows.where(F.exists(F.slice("cells", 1, width), lambda c: c.isNotNull()))


def build_layout(sheet: DataFrame, header_rows: tuple[int, ...] = (0, 1, 2), data_start: int = 3,
                 sample: int = 200, threshold: float = 0.8) -> SheetLayout:
    """Compute the sheet's column facts with three small aggregates."""
    width = sheet.agg(F.max(F.size("cells"))).first()[0] or 0
    names_df = dedupe_names(flatten_headers(sheet, width, header_rows))
    names = [r["unique_name"] for r in names_df.orderBy("col_idx").collect()]
    layout = SheetLayout(width=width, names=names)
    rows = data_rows(sheet, width, data_start)
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count(_cell(i)).alias(f"c{i}") for i in range(width)]).first()
    layout.kept_rows = int(counts["n"])
    layout.non_null = {i: int(counts[f"c{i}"]) for i in range(width)}
    layout.kept = [i for i in range(width) if layout.non_null[i] > 0]
    head = rows.orderBy("row_idx").limit(sample)
    parsed = head.agg(F.count(F.lit(1)).alias("n"),
                      *[F.sum(F.coalesce(sample_parses(_cell(i)), F.lit(0))).alias(f"p{i}")
                        for i in layout.kept]).first()
    n = parsed["n"] or 0
    layout.shares = {i: (parsed[f"p{i}"] or 0) / n if n else 0.0 for i in layout.kept}
    layout.numeric = {i for i in layout.kept if layout.shares[i] >= threshold}
    return layout


# --------------------------------------------------------------- cell views

def long_cells(rows: DataFrame, layout: SheetLayout, columns: list[int] | None = None) -> DataFrame:
    """``row_idx, col_idx, column_name, raw, value, number`` for every kept row
    and the given (default: kept) columns.

    Cells are cleaned in a wide projection first (one column per sheet
    column) and only then unpivoted, which keeps the generated code of each
    step small.
    """
    columns = layout.kept if columns is None else columns
    if not columns:
        return rows.sparkSession.createDataFrame(
            [], "row_idx long, col_idx int, column_name string, raw string, value string, "
                "number double")
    raw = rows.select("row_idx", *[_cell(i).alias(f"r{i}") for i in columns])
    norm = raw.select("row_idx", *[F.col(f"r{i}") for i in columns],
                      *[normalize_missing(F.col(f"r{i}")).alias(f"v{i}") for i in columns])
    num = norm.select("row_idx", *[F.col(f"r{i}") for i in columns],
                      *[F.col(f"v{i}") for i in columns],
                      *[(coerce_number(F.col(f"v{i}")) if i in layout.numeric
                         else F.lit(None).cast("double")).alias(f"n{i}") for i in columns])
    cells = F.array(*[F.struct(F.lit(i).alias("col_idx"),
                               F.lit(layout.name(i)).alias("column_name"),
                               F.col(f"r{i}").alias("raw"), F.col(f"v{i}").alias("value"),
                               F.col(f"n{i}").alias("number")) for i in columns])
    exploded = num.select("row_idx", F.explode(cells).alias("c"))
    return exploded.select("row_idx", "c.col_idx", "c.column_name", "c.raw", "c.value",
                           "c.number")


def table_names(layout: SheetLayout) -> dict[int, str]:
    """Column names for a table, where two names may not differ in case alone:
    a later one gets a number. Each is the sheet's own name otherwise."""
    names: dict[int, str] = {}
    taken = {layout.name(i).lower() for i in layout.kept}
    used: set[str] = set()
    for i in layout.kept:
        name, n = layout.name(i), 1
        while name.lower() in used or (n > 1 and name.lower() in taken):
            n += 1
            name = f"{layout.name(i)} ({n})"
        used.add(name.lower())
        names[i] = name
    return names


def wide_cells(rows: DataFrame, layout: SheetLayout, kind: str = "value") -> DataFrame:
    """One column per kept column, named by ``table_names``; the column's
    metadata has the sheet's own name.

    ``kind`` is ``raw`` (cell text), ``value`` (normalised text) or ``clean``
    (the coerced number for numeric columns, normalised text otherwise).
    Normalising and coercing are separate projections, so each stays small
    enough for whole-stage code generation.
    """
    kept, names = layout.kept, table_names(layout)
    own = {i: {"sheet_name": layout.name(i)} for i in kept}
    raw = rows.select("row_idx", *[_cell(i).alias(f"r{i}") for i in kept])
    if kind == "raw":
        return raw.select("row_idx", *[F.col(f"r{i}").alias(names[i], metadata=own[i])
                                       for i in kept])
    norm = raw.select("row_idx", *[normalize_missing(F.col(f"r{i}")).alias(f"v{i}") for i in kept])
    if kind != "clean":
        return norm.select("row_idx", *[F.col(f"v{i}").alias(names[i], metadata=own[i])
                                        for i in kept])
    return norm.select("row_idx", *[
        (coerce_number(F.col(f"v{i}")) if i in layout.numeric else F.col(f"v{i}"))
        .alias(names[i], metadata=own[i]) for i in kept])


def whole_number_text(x: Column) -> Column:
    """'9123456' for 9123456.0; null unless a whole number."""
    return F.when(x == F.floor(x), x.try_cast("long").cast("string"))


def search_columns(names: list[str], patterns: dict[str, str]) -> list[tuple[str, int, str, bool]]:
    """``(pattern_name, col_idx, name, is_first)`` for case-insensitive matches."""
    import re

    out = []
    for key, pattern in patterns.items():
        rx = re.compile(pattern, re.IGNORECASE)
        hits = [i for i, n in enumerate(names) if rx.search(n)]
        out += [(key, i, names[i], i == hits[0]) for i in hits]
    return out


def first_hit(names: list[str], pattern: str) -> int | None:
    hits = [h for h in search_columns(names, {"p": pattern}) if h[3]]
    return hits[0][1] if hits else None


def group_of(name: str) -> str:
    """Text before the first '|', trimmed (or the whole name, trimmed)."""
    return name.split("|", 1)[0].strip()
