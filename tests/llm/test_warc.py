"""ARC files made by the test, converted and read back."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import warc

HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
LONG = b"<html>" + bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n</html>"


def _arc(version, records):
    about = f"{version} 0 test\nfields\n".encode()
    middle = b" 200 - - 0 f.arc" if version == 2 else b""
    out = b"filedesc://f.arc 0.0.0.0 19990101000000 text/plain" + middle + b" %d\n" % len(about) + about + b"\n"
    for n, (kind, block) in enumerate(records):
        out += b"http://a/%d 192.0.2.1 1999010203040%d %s" % (n, n, kind) + middle + b" %d\n" % len(block) + block + b"\n"
    return out


def test_conversion(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(_arc(1, [(b"text/html", HTTP + LONG), (b"text/html", HTTP + b"short"), (b"text/html", HTTP)]))
    (tmp_path / "in/b.arc.gz").write_bytes(gzip.compress(_arc(2, [(b"text/html", HTTP + b"short"), (b"text/plain", LONG), (b"text/html", HTTP + LONG)])))
    records = warc.read_arc(spark, str(tmp_path / "in"))
    ordered = sorted(records.collect(), key=lambda r: (r["payload"] != LONG, r["http"]))
    records = spark.createDataFrame([(*r, i) for i, r in enumerate(ordered)], records.schema.add("id", "long"))
    warc.write_archive(warc.to_warc(records, "id"), str(tmp_path / "out"))
    back = warc.read_warc(spark, str(tmp_path / "out"))
    heads = [r["head"] for r in back.collect()]
    assert sorted(h["warc-type"] for h in heads) == ["resource", "response", "response", "response", "revisit", "revisit"]
    assert len({h["warc-record-id"] for h in heads}) == 6 and {h["warc-date"][:18] for h in heads} == {"1999-01-02T03:04:0"}
    key = F.element_at("head", "warc-record-id")
    got = warc.archived_payloads(back, key).collect()
    first = next(h["warc-record-id"] for h in heads if h["warc-type"] == "resource")
    assert sorted((r["payload_bytes"], r["record_type"], r["refers_to"] == first) for r in got if r["payload_bytes"] > 5) == [(len(LONG), "resource", False), (len(LONG), "revisit", True), (len(LONG), "revisit", True)]
    assert {r["payload_digest"] for r in got} == {hashlib.sha256(x).hexdigest() for x in (LONG, b"short", b"")}


def test_old_line_ends_odd_headers_and_short_dates(spark, tmp_path):
    # made-up records: bare line feeds, a header that isn't UTF-8, a date without seconds, no header
    bare, latin = b"HTTP/1.0 200 OK\nServer: x\n\n", b"HTTP/1.0 200 OK\r\nTitle: caf\xe9\r\n\r\n"
    blocks = [bare + b"a\r\n\r\nb", latin + b"c\n\nd", b"HTTP/1.0 304 Not Modified\r\n", b"plain", b""]
    file = _arc(1, [(b"text/html", b) for b in blocks]).replace(b"19990102030400 ", b"199901020304 ")
    (tmp_path / "a.arc").write_bytes(file)
    rows = sorted(warc.read_arc(spark, str(tmp_path)).collect(), key=lambda r: r["url"])
    assert [(r["http"], r["payload"]) for r in rows] == [(bare, b"a\r\n\r\nb"), (latin, b"c\n\nd"), (blocks[2], b""), (b"", b"plain"), (b"", b"")]
    assert [r["date"] for r in rows] == [f"1999010203040{i}" for i in range(5)]
    records = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "url string, ip string, date string, content_type string, http binary, payload binary, id long")
    warc.write_archive(warc.to_warc(records, "id"), str(tmp_path / "out"))
    back = warc.read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted((r["http"], r["payload"]) for r in back) == sorted((r["http"], r["payload"]) for r in rows)


def test_broken_archive_is_refused():
    good = _arc(1, [(b"text/html", HTTP + LONG)])
    assert len(list(warc.arc_records(good))) == 1
    with pytest.raises(ValueError, match="ends early"):
        list(warc.arc_records(good[:-20]))
    with pytest.raises(ValueError, match="header line"):
        list(warc.arc_records(good + b"junk\n"))
