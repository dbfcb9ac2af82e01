"""Convert legacy ARC archives to WARC.

An ARC file starts with a version block that names the fields of the header
lines to come; version 1 has five, version 2 ten.  Each header line ends with
the declared length of the content after it.  The converter gives every record
what WARC asks for and ARC lacks: an identifier, a full timestamp, a record type
and digests.  Of records with equal payloads the first becomes the response, the
others revisit it and carry no payload; short payloads are always kept.

Archives are written and read by Spark, so they can lie in any store it knows.
Files may be gzipped.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

#: Header fields by ARC version, in their order on the line.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads below this size are never replaced by a revisit.
MIN_REVISIT_BYTES = 100
#: More repeated payloads than this are joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
_BATCH_BYTES = 16_000_000


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and payload; without a header all is payload.  Old archives also end lines with bare line feeds."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, without its version block.  Raises on a broken header or a short record."""
    file, fields = _open(content), ARC_FIELDS[1]
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        wanted = ARC_FIELDS[1] if parts[0].startswith("filedesc://") and len(parts) == 5 else fields
        if parts[0].startswith("filedesc://") and len(parts) == 10:
            wanted = ARC_FIELDS[2]
        if len(parts) != len(wanted) or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        record = dict(zip(wanted, parts, strict=True))
        block = file.read(int(record["length"]))
        if len(block) != int(record["length"]):
            raise ValueError(f"record ends early: {line[:200]!r}")
        if parts[0].startswith("filedesc://"):
            fields = ARC_FIELDS[int(block.split(b" ", 1)[0])]
        else:
            yield record | {"block": block}


def warc_records(content: bytes) -> Iterator[dict]:
    """Header fields (lower case) and block of every record of one WARC file."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        length = int(head["content-length"])
        block = file.read(length)
        if len(block) != length:
            raise ValueError(f"record ends early: {head}")
        yield head | {"block": block}


def _read(spark: SparkSession, paths: list[str], kind: str) -> DataFrame:
    """Columns (head map, http binary, payload binary) of all records below ``paths``."""
    parse = {"arc": arc_records, "warc": warc_records}[kind]
    schema = "head map<string,string>, http binary, payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def flushed() -> pa.RecordBatch:
            types = (pa.map_(pa.string(), pa.string()), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["head", "http", "payload"])

        for batch in batches:
            for content in batch.column(0):
                for record in parse(content.as_py()):
                    http, payload = split_http(record.pop("block"))
                    rows.append((list(record.items()), http, payload))
                    size += len(payload) + 500
                    if size > _BATCH_BYTES:
                        yield flushed()
                        rows, size = [], 0
        yield flushed()

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, *paths: str) -> DataFrame:
    """Records of all ARC files below ``paths``: url, ip, date (14 digits), content_type, http, payload.

    Dates without seconds get ``00``.
    """
    head = [F.col("head")[name].alias(name) for name in ("url", "ip", "date", "content_type")]
    head[2] = F.regexp_replace(head[2], r"^(\d{12})$", "$100").alias("date")
    return _read(spark, list(paths), "arc").select(*head, "http", "payload")


def read_warc(spark: SparkSession, *paths: str) -> DataFrame:
    """Records of all WARC files below ``paths``: head (fields by lower-case name), http, payload."""
    return _read(spark, list(paths), "warc")


def record_id(key: Column) -> Column:
    """A UUID made from the record's key, so that a repeated run writes the same identifiers."""
    digest = F.md5(F.concat(F.lit("arc-record:"), key.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def to_warc(records: DataFrame, key: str) -> DataFrame:
    """One column ``record`` with a WARC record (without its closing blank lines) per row of ``records``.

    ``records`` has the columns of ``read_arc`` and a unique ``key``, whose
    order decides which of equal payloads is the response.
    """
    rows = records.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
    long_enough = F.col("size") >= MIN_REVISIT_BYTES
    seen = rows.where(long_enough).groupBy("digest").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    seen = materialize(seen, "repeated-payloads")
    if seen.count() <= BROADCAST_ROWS:
        seen = F.broadcast(seen)
    rows = rows.join(seen, "digest", "left")
    revisit = F.coalesce(long_enough & (F.col(key) != F.col("first")), F.lit(False))
    block = F.concat(F.col("http").cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), F.col(value) if isinstance(value, str) else value)

    is_http = F.length("http") > 0
    head = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", record_id(F.col(key))),
        line("WARC-Date", F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")),
        line("WARC-Target-URI", "url"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", record_id(F.col("first"))))).otherwise(""),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n\r\n"),
    )
    return rows.select(F.concat(head.cast("binary"), block).alias("record"))


def write_archive(records: DataFrame, path: str, end: str = _END) -> None:
    """Write a column of whole records as gzipped archive files, one per partition, each record closed by ``end``."""
    records.select(F.col(records.columns[0]).cast("string").alias("value")).write.option("lineSep", end).option("compression", "gzip").text(path)


def archived_payloads(archive: DataFrame, key: Column) -> DataFrame:
    """What the records of ``read_warc`` say about their payloads: size, digest, type and the key they refer to.

    ``key`` is the record's key as an expression on ``archive``.  Payloads that
    are there are digested anew; a revisit has the digest and size it declares.
    """
    head, revisit = F.col("head"), F.col("head")["warc-type"] == "revisit"
    records = archive.select(
        key.alias("key"),
        F.when(revisit, head["x-payload-length"].cast("long")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(head["warc-payload-digest"], "^sha256:", "")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        head["warc-type"].alias("record_type"),
        head["warc-record-id"].alias("record_id"),
        head["warc-refers-to"].alias("refers_to_id"),
    )
    records = materialize(records, "archived-payloads")
    referred = records.where("refers_to_id is not null").select(F.col("refers_to_id").alias("record_id")).distinct()
    targets = records.select("record_id", F.col("key").alias("refers_to")).join(referred, "record_id").withColumnRenamed("record_id", "refers_to_id")
    return records.join(targets, "refers_to_id", "left").select("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
