"""Decoding ``.xlsx`` workbooks into sheet rows on the executors.

Workbook files are read with Spark's ``binaryFile`` source (one row per file)
and decoded by ``mapInPandas``: each task opens its files' bytes as zip
archives and streams every worksheet's XML, one row in memory at a time, in
batches of rows. The texts that a workbook's cells share are held as a list. A workbook cannot be split, so parallelism is across
files. Cell texts are kept as written: shared and inline strings (rich text
runs joined), numbers as their stored text, booleans as TRUE/FALSE and error
values such as ``#DIV/0!`` as their text; a cell element without a value is
an empty (null) cell. A file that cannot be decoded yields one row with its
``error`` and no cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % MAIN_NS
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'B7'."""
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    """Text of a string item: its own <t>, or those of its rich text runs.
    Phonetic hints beside them are not part of the text."""
    parts = [elem, *elem.findall(_M + "r")]
    return "".join(t.text or "" for part in parts for t in part.findall(_M + "t"))


def _items(fh: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements of a list one by one. Each is taken out of its parent once it has
    been used, so the parser holds one at a time however long the list is."""
    parents = []
    for event, elem in ET.iterparse(fh, events=("start", "end")):
        if event == "start":
            parents.append(elem)
            continue
        parents.pop()
        if elem.tag == tag:
            yield elem
            parents[-1].clear()


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    out = []
    with zf.open(name) as fh:
        out.extend(_text_of(item) for item in _items(fh, _M + "si"))
    return out


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for rel in ET.parse(fh).getroot().iter("{%s}Relationship" % PKG_REL_NS):
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            rels[rel.get("Id")] = path
    with zf.open("xl/workbook.xml") as fh:
        root = ET.parse(fh).getroot()
    return [(s.get("name"), rels[s.get("{%s}id" % REL_NS)]) for s in root.iter(_M + "sheet")]


def _cell_text(c, shared: list[str], keep_errors: bool) -> str | None:
    kind = c.get("t")
    if kind == "e" and not keep_errors:
        return None
    if kind == "inlineStr":
        is_ = c.find(_M + "is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def decode_xlsx(path: str, content: bytes, keep_errors: bool = True) -> Iterator[tuple]:
    """Rows ``(file_path, sheet_idx, sheet_name, row_idx, cells, error)``. A row
    or cell without a reference follows the one before it. Error values are
    texts, or null without ``keep_errors``."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        shared = _shared_strings(zf)
        sheets = _sheets(zf)
    except Exception as exc:  # a corrupt or non-workbook file
        yield (path, None, None, None, None, f"{type(exc).__name__}: {exc}")
        return
    for sheet_idx, (name, member) in enumerate(sheets):
        try:
            with zf.open(member) as fh:
                row_idx = -1
                for elem in _items(fh, _M + "row"):
                    cells: dict[int, str | None] = {}
                    col = -1
                    for c in elem.iter(_M + "c"):
                        ref = c.get("r")
                        col = column_index(ref) if ref else col + 1
                        cells[col] = _cell_text(c, shared, keep_errors)
                    row_idx = int(elem.get("r")) - 1 if elem.get("r") else row_idx + 1
                    if not cells:
                        continue
                    width = max(cells) + 1
                    yield (path, sheet_idx, name, row_idx,
                           [cells.get(i) for i in range(width)], None)
        except Exception as exc:
            yield (path, sheet_idx, name, None, None, f"{type(exc).__name__}: {exc}")


def _decode_batches(batches: Iterator[pd.DataFrame], keep_errors: bool = True,
                    batch_rows: int = 5000):
    columns = [f.name for f in GRID_SCHEMA.fields]
    for pdf in batches:
        buf = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for row in decode_xlsx(path, content, keep_errors):
                buf.append(row)
                if len(buf) >= batch_rows:
                    yield pd.DataFrame(buf, columns=columns)
                    buf = []
        if buf:
            yield pd.DataFrame(buf, columns=columns)


def _ship_by_value() -> None:
    """Send this module's functions to the Python workers by value, so the
    executors need pandas but not this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_workbooks(files: DataFrame, keep_errors: bool = True) -> DataFrame:
    """Decode a ``binaryFile`` frame (``path``, ``content``) into sheet rows."""
    _ship_by_value()
    return files.select("path", "content").mapInPandas(
        lambda batches: _decode_batches(batches, keep_errors), GRID_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.[xX][lL][sS][xX]",
                   recursive: bool = True) -> DataFrame:
    """Decoded rows of every workbook under ``folder`` (glob ``pattern``)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return decode_workbooks(files)
