"""ARC archives converted to WARC and read back, on archives made up for the test."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from fleetlens.llm.archives import arc_records, read_warc, write_warc
from fleetlens.session import run_folder

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
      "Archive-length")
HEAD = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def _archive(version, records, packed=False):
    about = f"{version} 0 Made Up\n{V1 if version == 1 else V2}\n\n".encode()
    more = " 200 - - 0 a.arc" if version == 2 else ""
    parts = [f"filedesc://a.arc 0.0.0.0 19990101000000 text/plain{more} {len(about)}\n".encode()
             + about]
    parts += [f"{url} 10.0.0.1 {date} {kind}{more} {len(body)}\n".encode() + body + b"\n"
              for url, date, kind, body in records]
    return b"".join(gzip.compress(p) for p in parts) if packed else b"".join(parts)


def test_both_versions_and_damaged_archives():
    records = [("http://a.example/x y", "19990203040506", "text/html", HEAD + b"one\n\ntwo"),
               ("dns:a.example", "1999", "text/dns", b"a.example 10.0.0.1"),
               ("http://b.example/", "nonsense", "text/html", b"")]
    for version, packed in ((1, False), (2, False), (1, True), (2, True)):
        got = list(arc_records(_archive(version, records, packed)))
        assert [r.uri for r in got[1:]] == [r[0] for r in records]
        assert [r.body for r in got[1:]] == [r[3] for r in records]
        assert [r.date for r in got] == ["1999-01-01T00:00:00Z", "1999-02-03T04:05:06Z",
                                         "1999-01-01T00:00:00Z", "1999-01-01T00:00:00Z"]
        assert not any(r.truncated for r in got)
    plain = _archive(1, records[:1])
    cut = list(arc_records(plain[:-6]))
    assert (cut[1].truncated, cut[1].body) == (True, HEAD + b"one")
    noisy = plain.replace(b"http://a.example", b"\nnot a header\nhttp://a.example")
    assert [r.uri for r in arc_records(noisy)][1:] == ["http://a.example/x y"]
    assert list(arc_records(b"")) == []
    assert len(list(arc_records(_archive(1, records, packed=True)[:-30]))) == 3


def test_round_trip_with_revisits(spark):
    odd = [b"", b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n", bytes(range(256)), b"z" * 300_000]
    pages = [(f"http://a.example/{i}", f"2001010100{i:02d}00", HEAD + (odd + [b"same"] * 3)[i % 7])
             for i in range(30)]
    archives = [("a.arc", _archive(1, [(u, d, "text/html", b) for u, d, b in pages[:17]])),
                ("b.arc.gz", _archive(2, [(u, d, "text/html", b) for u, d, b in pages[17:]], True)),
                ("empty", b""), ("null", None)]
    df = spark.createDataFrame([(p, c, 1) for p, c in archives], "path string, content binary, type int")
    folder = run_folder(spark, "warc-test")
    write_warc(df, folder)
    rows = [r for r in read_warc(spark, folder, payloads=True).collect() if r.type != "warcinfo"]
    assert len(rows) == 30
    by_uri, names = {r.uri: r for r in rows}, {r.record_id: r.uri for r in rows}
    first = {}
    for uri, _, body in pages:
        payload, got = body[len(HEAD):], by_uri[uri]
        assert bytes(got.payload) == payload
        assert got.payload_bytes == len(payload)
        assert got.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert got.intact
        # Empty payloads are under the limit of one byte.
        original = first.setdefault(payload, uri) if payload else uri
        assert (got.type == "response") == (original == uri)
        assert names.get(got.refers_to) == (None if original == uri else original)


def test_largest_key_stays_whole(spark):
    bodies = [HEAD + b"same"] * 5
    df = spark.createDataFrame([("a", _archive(1, [
        (f"http://a.example/{i}", "20010101000000", "text/html", b) for i, b in enumerate(bodies)]))],
        "path string, content binary")
    folder = run_folder(spark, "warc-test")
    write_warc(df, folder, first=-F.regexp_extract("uri", r"(\d+)$", 1).cast("int"))
    rows = read_warc(spark, folder).collect()
    assert [r.uri for r in rows if r.type == "response"] == ["http://a.example/4"]
    text = "".join(r.value for r in spark.read.text(folder, wholetext=True).collect())
    assert len(re.findall("WARC-Refers-To-Target-URI: http://a.example/4", text)) == 4


def test_no_archives(spark):
    folder = run_folder(spark, "warc-test")
    write_warc(spark.createDataFrame([], "path string, content binary"), folder)
    assert read_warc(spark, folder).collect() == []
