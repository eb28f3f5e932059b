"""Legacy web archives (ARC) turned into WARC archives, and WARC archives read.

An ARC archive names its version and the fields of its header lines in its first
record; every later record is a header line and as many bytes as that line
declares. The conversion gives each record what WARC asks for: an identifier, an
ISO time, a type, a payload digest. Of records with equal payloads one is written
whole, and the others become revisits that refer to it.

Archives come as a table ``path, content``, which is what Spark's ``binaryFile``
source reads, plain or gzipped. A first pass takes everything but the payloads and
decides on the revisits; the second converts archive by archive and writes the
records through Spark's text sink, whose line separator is the end of a WARC record.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.operators.order import join_groups

# Header lines of the two ARC versions, for archives that lack their first record.
FIELDS = {
    5: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    10: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum",
         "Location", "Offset", "Filename", "Archive-length"],
}
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# A WARC file is read as one value, so files are cut at about this size.
FILE_BYTES = 32 << 20
BATCH_BYTES = 16 << 20
HEADS = ("archive string, place long, type string, uri string, date string, head string, "
         "payload_bytes long, payload_digest string, truncated boolean")
RECORDS = ("record_id string, type string, uri string, date string, head string, "
           "payload_bytes long, payload_digest string, refers_to string, intact boolean, "
           "payload binary")


class ArcRecord(NamedTuple):
    uri: str
    ip: str
    date: str
    content_type: str
    body: bytes
    truncated: bool


def _opened(content: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)


def _iso(date: str, otherwise: str) -> str:
    """``YYYYMMDDhhmmss``, or a shorter form of it, as a WARC date."""
    try:
        return datetime.strptime(date + "00000101000000"[len(date):], "%Y%m%d%H%M%S").strftime(
            "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return otherwise


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC archive, its own description first.

    Lines that are no header are passed over until one is. A record that the
    archive's end cuts off is marked as truncated.
    """
    stream, fields, made = _opened(content), None, "1970-01-01T00:00:00Z"
    try:
        while line := stream.readline():
            line = line.decode("utf-8", "replace").strip("\r\n")
            own = line.startswith("filedesc:")
            names = fields or FIELDS.get(len(line.split(" ")), FIELDS[5])
            # A URL may hold spaces, the fields after it do not.
            values = line.rsplit(" ", len(names) - 1)
            if own:
                values, names = line.split(" "), FIELDS[5]
                values = values[:4] + values[-1:]
            if len(values) != len(names) or not re.fullmatch("[0-9]+", values[-1]):
                continue
            header, size = dict(zip(names, values, strict=True)), int(values[-1])
            try:
                body = stream.read(size)
            except (EOFError, zlib.error, gzip.BadGzipFile):
                body = b""
            date = _iso(header["Archive-date"], made)
            if own:
                made, lines = date, body.decode("utf-8", "replace").splitlines()
                if len(lines) > 1 and lines[1].endswith("Archive-length"):
                    fields = lines[1].split(" ")
            yield ArcRecord(header["URL"], header["IP-address"], date,
                            header["Content-type"], body, len(body) < size)
    except (EOFError, zlib.error, gzip.BadGzipFile):
        return


def _parted(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP head, with the blank line that ends it, and the payload."""
    end = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
    return (body[:end.end()], body[end.end():]) if end else (b"", body)


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _type(record: ArcRecord, head: bytes) -> str:
    if record.uri.startswith("filedesc:"):
        return "warcinfo"
    return "response" if head else "resource"


def _record_id(archive: str, place: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{place}").urn


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``BATCH_BYTES``, measured on column ``size``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 200 + len(row[size] or b"")
        if total > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
            schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                for place, record in enumerate(arc_records(content.as_py() or b"")):
                    head, payload = _parted(record.body)
                    yield (archive, place, _type(record, head), record.uri, record.date,
                           head.decode("utf-8", "replace"), len(payload), _digest(payload),
                           record.truncated)
    yield from _batches(rows(), _arrow(HEADS), 5)


def _header(lines: dict[str, str | None]) -> bytes:
    return ("WARC/1.0\r\n" + "\r\n".join(
        f"{k}: {v}" for k, v in lines.items() if v is not None) + END).encode()


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for archive, content, notes in zip(batch["path"].to_pylist(), batch["content"],
                                               batch["revisits"].to_pylist(), strict=True):
                revisits = {n["place"]: n for n in notes or []}
                for place, record in enumerate(arc_records(content.as_py() or b"")):
                    head, payload = _parted(record.body)
                    kind, first = _type(record, head), revisits.get(place)
                    block = head if first else record.body
                    media = {"warcinfo": "text/plain",
                             "response": "application/http; msgtype=response"}.get(
                                 kind, record.content_type)
                    yield (_header({
                        "WARC-Type": "revisit" if first else kind,
                        "WARC-Record-ID": f"<{_record_id(archive, place)}>",
                        "WARC-Date": record.date,
                        "WARC-Target-URI": None if kind == "warcinfo" else record.uri,
                        "WARC-Filename": record.uri[11:] if kind == "warcinfo" else None,
                        "WARC-IP-Address":
                            None if record.ip in ("0.0.0.0", "0", "-") else record.ip,
                        "WARC-Payload-Digest":
                            None if kind == "warcinfo" else f"sha1:{_digest(payload)}",
                        "WARC-Truncated": "unspecified" if record.truncated else None,
                        "WARC-Profile": SAME_PAYLOAD if first else None,
                        "WARC-Refers-To": first and f"<{_record_id(first['archive'], first['first'])}>",
                        "WARC-Refers-To-Target-URI": first and first["uri"],
                        "WARC-Refers-To-Date": first and first["date"],
                        "Content-Type": media,
                        "Content-Length": str(len(block)),
                    }) + block,)
    yield from _batches(rows(), _arrow("record binary"), 0)


def write_warc(archives: DataFrame, folder: str, first: Column | None = None,
               least_bytes: int = 1) -> None:
    """Convert ARC archives (``path, content``) to WARC files in a new ``folder``.

    Of whole responses with equal payloads of at least ``least_bytes``, the one with
    the smallest ``first`` is written in full, by default the earliest capture; ties
    go to the first archive and record. ``first`` may use the columns of ``HEADS``.

    Null or empty contents have no records. Bytes that are no ARC record are passed
    over, and a record that its archive cuts off is kept with a note. Archives that
    repeat a path are converted each, with the same identifiers. Without archives the
    folder has no records. Other columns are ignored.
    """
    archives = archives.select("path", "content")
    heads = stored(archives.mapInArrow(_heads, HEADS), "arc-heads", "zstd")
    able = heads.where((F.col("type") == "response") & ~F.col("truncated")
                       & (F.col("payload_bytes") >= least_bytes))
    keys = able.select("payload_digest", "archive", "place",
                       (F.col("date") if first is None else first).alias("order"))
    # Stored tables have a known size: Spark broadcasts small ones, and the rest stays put.
    groups = stored(keys.groupBy("payload_digest").agg(
        F.min(F.struct("order", "archive", "place")).alias("original"),
        F.count("*").alias("n")).where("n > 1"), "payloads")
    originals = groups.select("payload_digest", "n", "original.archive", "original.place").join(
        heads.select("archive", "place", "uri", "date").distinct(), ["archive", "place"]).select(
        "payload_digest", "n", F.struct("archive", F.col("place").alias("first"), "uri",
                                        "date").alias("original"))
    size = heads.agg(F.count("*"), F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()
    revisits = join_groups(keys.drop("order"), stored(originals, "originals"),
                           ["payload_digest"], "n", size[0] // 1000)
    revisits = revisits.where((F.col("archive") != F.col("original.archive"))
                              | (F.col("place") != F.col("original.first")))
    notes = stored(revisits.groupBy(F.col("archive").alias("path")).agg(F.collect_list(
        F.struct("place", "original.*")).alias("revisits")), "revisits")
    records = archives.join(notes, "path", "left").mapInArrow(_converted, "record binary")
    per_file = max(1, FILE_BYTES * size[0] // (size[1] + 500 * size[0] + 1))
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option(
        "maxRecordsPerFile", per_file).text(folder)


def _warc_rows(content: bytes, payloads: bool) -> Iterator[tuple]:
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while line := stream.readline().strip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        block = stream.read(int(header["content-length"]))
        kind, told = header["warc-type"], header.get("warc-payload-digest", "")[5:]
        head, payload = _parted(block)
        whole = kind in ("response", "resource")
        digest = _digest(payload) if whole else told or None
        refers = header.get("warc-refers-to", "").strip("<>") or None
        yield (header["warc-record-id"].strip("<>"), kind, header.get("warc-target-uri"),
               header["warc-date"], head.decode("utf-8", "replace"),
               len(payload) if whole else None, digest, refers, not told or digest == told,
               payload if payloads and whole else None)


def read_warc(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all WARC files of a folder, plain or gzipped.

    ``record_id, type, uri, date, head`` (of HTTP), ``payload_bytes``,
    ``payload_digest``, ``refers_to`` (the record that a revisit refers to),
    ``intact`` (the payload has the digest that its record states) and ``payload``,
    which is null unless asked for. Revisits take the size and payload of the record
    they refer to where the folder holds it.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for content in batch["content"]
                for row in _warc_rows(content.as_py(), payloads))
        yield from _batches(rows, _arrow(RECORDS), 9)

    files = spark.read.format("binaryFile").load(folder).select("content")
    records = stored(files.mapInArrow(parsed, RECORDS), "warc-records", "zstd")
    wanted = stored(records.where("refers_to is not null").groupBy("refers_to").agg(
        F.count("*").alias("n")), "referred")
    originals = records.select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("first_bytes"),
        F.col("payload").alias("first_payload"), F.col("head").alias("first_head"))
    originals = stored(wanted.join(originals, "refers_to"), "originals")
    found = join_groups(records, originals, ["refers_to"], "n", records.count() // 1000)
    return found.withColumn("payload_bytes", F.coalesce("payload_bytes", "first_bytes")).withColumn(
        "payload", F.coalesce("payload", "first_payload")).drop("n", "first_bytes", "first_payload")
