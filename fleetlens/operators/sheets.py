"""Fleet report workbooks as data: scan, sheet choice, header row, canonical
column names, validation and conformed panel records.

Workbooks arrive as decoded sheet rows ``(file_path, sheet_idx, sheet_name,
row_idx, cells)``. Every step keeps the per-file layout as data (one small row
per file or per file column) and joins it to the rows, so one job handles any
number of files with different layouts. No file is ever processed alone on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.aliases import (NUMERIC_COLUMNS, REQUIRED_COLUMNS, alias_lookup,
                                         all_aliases)
from fleetlens.functions.columns import decimal_number, decimal_numbers, strip_ws
from fleetlens.session import compute_once

FILE = "file_path"

# Name fragments that mark the data sheet, in priority order.
SHEET_PRIORITY = ["data", "report", "emission", "detail"]

# Headers are looked for among the rows with the lowest indexes first.
TOP_ROWS = 40

# Rows meet their sheet's layout in blocks of this many, so that one long sheet
# spreads over many tasks.
BLOCK_ROWS = 10_000


# ------------------------------------------------------------------- scan

def scan_files(report_files: DataFrame) -> DataFrame:
    """Extension, acceptance and rejection reason of every received file."""
    name = F.col("file_name")
    ext = F.when(name.contains("."),
                 F.concat(F.lit("."), F.lower(F.substring_index(name, ".", -1)))).otherwise("")
    good_ext = ext.isin(".xlsx", ".xls")
    non_empty = F.col("size_bytes") > 0
    return report_files.select(
        FILE, ext.alias("extension"), (good_ext & non_empty).alias("accepted"),
        F.when(~good_ext, "bad_extension").when(~non_empty, "empty_file").alias("reason"))


# ----------------------------------------------------------------- sheets

def sheet_extents(sheet_rows: DataFrame) -> DataFrame:
    """Sheets that have rows: name, row count, widest row (``width``), last row
    index and the number of rows among the first ``TOP_ROWS`` indexes (``n_top``)."""
    named = sheet_rows.groupBy(FILE, "sheet_idx", "sheet_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("cells")).alias("width"),
        F.max("row_idx").alias("last_row"), F.count_if(F.col("row_idx") < TOP_ROWS).alias("n_top"))
    return named.groupBy(FILE, "sheet_idx").agg(
        F.min("sheet_name").alias("sheet_name"), F.sum("n_rows").alias("n_rows"),
        F.max("width").alias("width"), F.max("last_row").alias("last_row"),
        F.sum("n_top").alias("n_top"))


def sheet_catalog(sheet_rows: DataFrame) -> DataFrame:
    """Sheets that have rows, with their names and row counts."""
    return sheet_extents(sheet_rows).select(FILE, "sheet_idx", "sheet_name", "n_rows")


def sheet_priority(name: Column) -> Column:
    lowered = F.lower(name)
    expr = None
    for i, fragment in enumerate(SHEET_PRIORITY):
        cond = lowered.contains(fragment)
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.otherwise(len(SHEET_PRIORITY))


def select_sheets(catalog: DataFrame) -> DataFrame:
    """The data sheet of each file: name pattern priority, then sheet order."""
    best = catalog.groupBy(FILE).agg(F.min(F.struct(
        sheet_priority(F.col("sheet_name")).alias("p"), F.col("sheet_idx"),
        F.col("sheet_name"))).alias("s"))
    return best.select(FILE, "s.sheet_idx", "s.sheet_name")


# ----------------------------------------------------------------- header

def _norm_header(cell: Column) -> Column:
    return F.lower(strip_ws(cell))


def detect_header_rows(sheet_rows: DataFrame, extents: DataFrame, chosen: DataFrame,
                       sample: int = 10, alias_share: float = 0.3,
                       filled_share: float = 0.5) -> DataFrame:
    """Header row of each chosen sheet from its first ``sample`` rows.

    The first row wins when more than ``alias_share`` of the sheet width are
    known header spellings; else the first row more than ``filled_share``
    filled; else the first row. Only counts of the top rows are shuffled, never
    their cells. A sheet whose first rows lie further down is read as a whole.
    ``extents`` (see ``sheet_extents``) is used several times: pass it computed.
    """
    sheet = [FILE, "sheet_idx"]
    sizes = extents.join(chosen.select(*sheet), sheet, "left_semi").select(
        *sheet, "width", "n_rows", "n_top")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.select(
            *sheet, "row_idx",
            F.size(F.filter("cells", lambda c: _norm_header(c).isin(all_aliases()))).alias("_alias"),
            F.size(F.filter("cells", lambda c: c.isNotNull() & (c != ""))).alias("_filled"))

    top = counted(sheet_rows.where(F.col("row_idx") < TOP_ROWS))
    late = sizes.where((F.col("n_top") < sample) & (F.col("n_rows") > F.col("n_top")))
    if not late.isEmpty():
        top = top.unionByName(counted(sheet_rows.where(F.col("row_idx") >= TOP_ROWS)).join(
            late.select(*sheet), sheet, "left_semi"))
    first = Window.partitionBy(*sheet).orderBy("row_idx")
    head = (top.join(sizes, sheet).withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") <= sample))
    w = F.col("width")
    per_file = head.groupBy(*sheet).agg(
        F.min(F.when(F.col("_rn") == 1, F.struct(
            (F.col("_alias") > alias_share * w).alias("ok"), F.col("row_idx")))).alias("_first"),
        F.min(F.when(F.col("_filled") > filled_share * w, F.col("row_idx"))).alias("_filled_row"),
        F.min("row_idx").alias("_top"))
    header = (F.when(F.col("_first.ok"), F.col("_first.row_idx"))
              .otherwise(F.coalesce(F.col("_filled_row"), F.col("_top"))))
    return per_file.select(*sheet, header.alias("header_row_idx"))


def canonical_name(cell: Column) -> Column:
    """Alias target of the lower-cased, trimmed text; else spaces become '_'."""
    h = _norm_header(cell)
    return F.when(cell.isNotNull(),
                  F.coalesce(F.element_at(alias_lookup(), h), F.regexp_replace(h, " ", "_")))


def header_cells(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per header cell: ``(file_path, col_idx, header, canonical)``. Rows
    below the lowest header are left out before the join; pass ``headers`` computed."""
    lowest = headers.agg(F.max("header_row_idx")).first()[0]
    rows = sheet_rows.where(F.col("row_idx") <= F.lit(lowest).cast("long")).join(headers.withColumnRenamed("header_row_idx", "row_idx"),
                           [FILE, "sheet_idx", "row_idx"], "left_semi")
    cells = rows.select(FILE, F.posexplode("cells").alias("col_idx", "header"))
    return cells.select(FILE, F.col("col_idx").cast("int"), "header",
                        canonical_name(F.col("header")).alias("canonical"))


# ------------------------------------------------------------- data rows

def first_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet, the first row with the most number-like cells."""
    pattern = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    scored = sheet_rows.select(FILE, "sheet_idx", "row_idx", F.size(F.filter(
        "cells", lambda c: strip_ws(c).rlike(pattern))).alias("score"))
    best = scored.groupBy(FILE, "sheet_idx").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("row_idx"))).alias("b"))
    return best.select(FILE, "sheet_idx", F.col("b.row_idx").alias("first_data_row"),
                       (-F.col("b.neg")).cast("int").alias("max_score"))


def instructed_sheets(catalog: DataFrame, instructions: DataFrame) -> DataFrame:
    """The data sheet of each file: the one that the sender names, if any. A
    file without the named sheet has none."""
    named = instructions.select(FILE, F.col("sheet_name").alias("_named"))
    fitting = catalog.join(named, FILE, "left").where(
        F.col("_named").isNull() | (F.col("_named") == F.col("sheet_name")))
    return select_sheets(fitting.drop("_named"))


def instructed_headers(detected: DataFrame, chosen: DataFrame,
                       instructions: DataFrame) -> DataFrame:
    """Header row of each chosen sheet: where the sender puts it, else as
    detected."""
    told = instructions.where("header_row is not null").select(
        FILE, (F.coalesce("skip_rows", F.lit(0)) + F.col("header_row")).cast("long").alias("_told"))
    both = chosen.select(FILE, "sheet_idx").join(detected, [FILE, "sheet_idx"], "left").join(
        told, FILE, "left")
    return both.select(FILE, "sheet_idx", F.coalesce("_told", "header_row_idx").alias(
        "header_row_idx")).where("header_row_idx is not null")


def data_rows(sheet_rows: DataFrame, layout: DataFrame, *columns: str) -> DataFrame:
    """``file_path, row_idx, cells`` of the rows below the header that are not
    entirely empty, with ``columns`` of their file's layout. Files that
    ``layout`` lacks have no rows."""
    sheet = [FILE, "sheet_idx"]

    def block(row: str) -> Column:
        return F.floor(F.col(row) / BLOCK_ROWS)

    blocks = layout.where(F.col("last_row") > F.col("header_row_idx")).select(
        *sheet, "header_row_idx", *columns,
        F.explode(F.sequence(block("header_row_idx"), block("last_row"))).alias("_block"))
    return (sheet_rows.where(F.exists("cells", lambda c: c.isNotNull()))
            .select(*sheet, "row_idx", "cells", block("row_idx").alias("_block"))
            .join(blocks, [*sheet, "_block"])
            .where(F.col("row_idx") > F.col("header_row_idx"))
            .select(FILE, "row_idx", "cells", *columns))


def layout_and_rows(sheet_rows: DataFrame, report_files: DataFrame,
                    instructions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-file layout, and the sheet rows for ``data_rows``.

    ``layout`` has one row per accepted file with a chosen sheet: ``sheet_idx,
    header_row_idx, last_row, names`` (canonical name per column), ``kept`` (the
    name, or null for a column that is empty over the data rows), ``total_rows,
    columns_found, missing_required, null_counts, is_valid, dup_numeric,
    whole_years`` (false if a year has a fraction).

    ``instructions`` may hold a sender's choices, one row per file with
    ``sheet_name``, ``skip_rows`` (rows at the top to ignore) and ``header_row``
    (position of the header after those); null leaves the choice to this job.
    """
    accepted = scan_files(report_files).where("accepted").select(FILE)
    sr = sheet_rows
    if instructions is not None:
        skipped = instructions.where("skip_rows > 0").select(FILE, "skip_rows")
        sr = sr.join(skipped, FILE, "left").where(
            F.col("row_idx") >= F.coalesce("skip_rows", F.lit(0))).drop("skip_rows")
    # Tables with a row per file or sheet are computed once; the rows themselves
    # are read again where they are needed, which is cheaper than keeping them.
    extents = compute_once(sheet_extents(sr).join(accepted, FILE, "left_semi"))
    chosen = (select_sheets(extents) if instructions is None
              else instructed_sheets(extents, instructions))
    headers = detect_header_rows(sr, extents, chosen)
    if instructions is not None:
        headers = instructed_headers(headers, chosen, instructions)
    headers = compute_once(headers)
    names = (header_cells(sr, headers)
             .groupBy(FILE).agg(F.sort_array(F.collect_list(
                 F.struct("col_idx", "canonical"))).alias("_h"))
             .select(FILE, F.transform("_h", lambda x: x["canonical"]).alias("names")))
    headers = compute_once(
        headers.join(extents.select(FILE, "sheet_idx", "last_row"), [FILE, "sheet_idx"])
        .join(names, FILE, "left")
        .withColumn("names", F.coalesce("names", F.array().cast("array<string>"))))

    numeric = F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])
    # Each row gets a filled cell in front, without a name: position 0 counts rows.
    front = F.array(F.lit(""))
    cells = (data_rows(sr, headers, "names")
             .select(FILE, F.posexplode(F.arrays_zip(
                 F.concat(front, "names").alias("name"), F.concat(front, "cells").alias("raw"))))
             .select(FILE, "pos", "col.name", "col.raw").where(F.col("raw").isNotNull())
             .withColumn("is_num", F.coalesce(F.array_contains(numeric, F.col("name")), F.lit(False)))
             .withColumn("number", F.when(F.col("is_num"), decimal_number("raw"))))
    col_stats = cells.groupBy(FILE, "pos").agg(
        F.count_if(~F.col("is_num") | F.col("number").isNotNull()).alias("valued"),
        F.count_if(F.col("number") != F.floor("number")).alias("fractions"))
    per_file = col_stats.groupBy(FILE).agg(
        F.max(F.when(F.col("pos") == 0, F.col("valued"))).alias("total_rows"),
        F.collect_list(F.when(F.col("pos") > 0, F.struct(
            (F.col("pos") - 1).alias("pos"), "valued", "fractions"))).alias("_stats"))

    layout = (headers.join(per_file, FILE, "left")
              .withColumn("total_rows", F.coalesce("total_rows", F.lit(0)).cast("long"))
              .withColumn("_stats", F.coalesce("_stats", F.array().cast(
                  "array<struct<pos:int,valued:bigint,fractions:bigint>>"))))
    kept_pos = F.transform("_stats", lambda s: s["pos"])
    layout = layout.withColumn("kept", F.transform(
        "names", lambda n, i: F.when(F.array_contains(kept_pos, i), n)))
    layout = layout.withColumn("whole_years", ~F.exists("_stats", lambda s: (
        s["pos"] + 1 == F.array_position("kept", "year")) & (s["fractions"] > 0)))
    found = F.sort_array(F.transform("_stats", lambda s: F.struct(
        s["pos"].alias("pos"), F.try_element_at("names", s["pos"] + 1).alias("name"),
        (F.col("total_rows") - s["valued"]).alias("nulls"))))
    layout = layout.withColumn("_found", F.filter(found, lambda x: x["name"].isNotNull()))
    found_names = F.transform("_found", lambda x: x["name"])
    first_of_name = F.filter("_found", lambda x, i: F.array_position(found_names, x["name"]) == i + 1)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_sort(F.array_except(required, found_names))
    num_found = F.filter(found_names, lambda n: F.array_contains(numeric, n))
    layout = (layout
              .withColumn("columns_found", found_names)
              .withColumn("missing_required", missing)
              .withColumn("null_counts", F.map_from_entries(F.transform(
                  first_of_name, lambda x: F.struct(x["name"], x["nulls"].cast("long")))))
              .withColumn("is_valid", F.size(missing) == 0)
              .withColumn("dup_numeric", F.size(num_found) > F.size(F.array_distinct(num_found)))
              .drop("_stats", "_found"))
    return compute_once(layout), sr


def cell_of(name: str) -> Column:
    """Text of the first kept column mapped to ``name`` (needs ``cells``, ``kept``)."""
    pos = F.array_position("kept", name)
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def entity_key(name: Column, digits: int = 12) -> Column:
    """First ``digits`` hex digits of the MD5 of the name's UTF-8 bytes."""
    return F.when(name.isNotNull(), F.substring(F.md5(name), 1, digits))


def entity_id(name: Column, own: Column, digits: int = 12) -> Column:
    """The vehicle id: in a file with an id column that column's value, null
    included, else the key of the name (needs ``kept``)."""
    return F.when(F.array_contains("kept", "entity_id"), own).otherwise(
        entity_key(name, digits)).alias("entity_id")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def conform(rows_with_layout: DataFrame, key_digits: int = 12) -> DataFrame:
    """Panel columns of each data row, typed, with light text clean-up.

    Adds ``whole_year``: false when the year is a number with a fraction
    (such a file must fail as a whole). Cells are looked up and parsed as arrays:
    one short expression for all columns, which the JVM compiles, where one
    expression per column grows too long for that.
    """
    texts = ["entity_name", "entity_id", "operator_id", "type"]
    numbers = ["year", "age", "size", "fuel", "co2", "km"]

    def found(names: list[str]) -> Column:
        places = F.transform(F.array(*map(F.lit, names)), lambda n: F.array_position("kept", n))
        return F.transform(places, lambda p: F.when(
            p > 0, F.try_element_at("cells", p.cast("int"))))

    parsed = rows_with_layout.select(FILE, "row_idx", "kept", found(texts).alias("_texts"),
                                     decimal_numbers(found(numbers)).alias("_numbers"))
    nums = parsed.select(
        FILE, "row_idx", "kept", *[F.col("_texts")[i].alias(f"_t_{c}") for i, c in enumerate(texts)],
        *[F.col("_numbers")[i].alias(c) for i, c in enumerate(numbers)])
    year = F.col("year")
    return nums.select(
        FILE, "row_idx",
        entity_id(F.col("_t_entity_name"), F.col("_t_entity_id"), key_digits),
        F.when(year == F.floor(year), year.try_cast("int")).alias("year"),
        blank_to_null(strip_ws("_t_operator_id")).alias("operator_id"),
        blank_to_null(F.lower(strip_ws("_t_type"))).alias("type"),
        "size", F.ceil("age").try_cast("int").alias("age"), "fuel", "co2", "km",
        (year.isNull() | (year == F.floor(year))).alias("whole_year"))


def complete(conformed: DataFrame) -> Column:
    """A conformed row can be stored: vehicle id, year, CO2 and km present."""
    return (conformed["entity_id"].isNotNull() & conformed["year"].isNotNull()
            & conformed["co2"].isNotNull() & conformed["km"].isNotNull())
