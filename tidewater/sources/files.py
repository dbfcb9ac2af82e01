"""File sources and sinks: exact CSV round trips, JSON-lines exports and zip archives of CSV.

CSV is written RFC 4180 style (quotes doubled), with no trimming, so quotes,
commas, newlines, CRLF, tabs and surrounding blanks survive.  A null is written
as an empty unquoted field and an empty string as ``""``; on read the quoted
empty is mapped through a marker, one NUL, so the two stay apart.  Texts of NULs
alone are written with one more.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_EMPTY_MARK = "\u0000"
#: Records of an archive that are handed to Spark at once.
RECORDS_AT_ONCE = 10_000

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",  # stated, since a reader would otherwise guess it from a line break inside a text
}


def _is_nuls(name: str) -> Column:
    return F.col(name).startswith(_EMPTY_MARK) & (F.replace(F.col(name), F.lit(_EMPTY_MARK), F.lit("")) == "")


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV, replacing earlier output by default.  ``single_file`` merges to one file (serial; only on request)."""
    texts = {f.name: F.when(_is_nuls(f"`{f.name}`"), F.concat(f"`{f.name}`", F.lit(_EMPTY_MARK))).otherwise(F.col(f"`{f.name}`")) for f in df.schema if f.dataType == T.StringType()}
    df = df.withColumns(texts) if texts else df
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .options(header=header, nullValue="", emptyValue='""', **_COMMON)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema, keeping null and empty text apart."""
    raw = (
        spark.read.options(header=header, multiLine=True, nullValue="", emptyValue=_EMPTY_MARK, mode="PERMISSIVE", **_COMMON)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(_is_nuls(f.name), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json_lines(df: DataFrame, path: str, single_file: bool = False, compression: str | None = None) -> None:
    """Export as JSON lines, replacing earlier output; nulls are written as absent fields."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with an explicit schema and the export timestamp format."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def _first_member_records(content: bytes) -> Iterator[list[str | None]]:
    """CSV records of an archive's first member, read as they are asked for."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = [i for i in archive.infolist() if not i.is_dir()]
        if members:
            with archive.open(members[0]) as member:
                # QUOTE_NOTNULL: an unquoted empty field reads as None, a quoted one as ""
                yield from csv.reader(io.TextIOWrapper(member, encoding="utf-8", newline=""), quoting=csv.QUOTE_NOTNULL)


def read_zip_csv(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.zip") -> DataFrame:
    """Read many zip archives, taking the first member of each as headered UTF-8 CSV.

    Spark's binary-file source lists the archives and hands one archive per row
    to the executors; each task unpacks only the first member and splits it into
    records with Python's ``csv`` module (quotes and embedded newlines handled).
    Fields travel as text and are cast to ``schema`` by Spark; an empty unquoted
    field is null and a quoted empty field is empty text.  Columns are matched by the header's names, so member column order does
    not matter; other members are ignored.
    """
    names = [f.name for f in schema.fields]
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("content")

    def unpack(batches):
        import pandas as pd

        for pdf in batches:
            for content in pdf["content"]:
                records = _first_member_records(bytes(content))
                pos = {h: i for i, h in enumerate(next(records, []))}
                for some in batched(records, RECORDS_AT_ONCE):
                    rows = [[rec[pos[n]] if n in pos and pos[n] < len(rec) else None for n in names] for rec in some]
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    text = files.mapInPandas(unpack, ", ".join(f"`{n}` string" for n in names))
    # malformed values become null rather than failing the read, as in Spark's permissive CSV mode
    return text.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
