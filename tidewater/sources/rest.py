"""REST intake: fetch endpoints on the executors and crawl from list pages to linked children.

Requests are a DataFrame of paths; distinct paths are spread over tasks and
each task calls a transport for its share, so fetches run in parallel and no
response body passes through the driver.  A transport is any picklable
callable ``(path, headers) -> (status, body)``; it may also offer
``fetch_many(paths, headers)`` to serve a whole batch at once.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tidewater.functions.paths import template
from tidewater.session import materialize

log = logging.getLogger(__name__)

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("request_path", T.StringType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


class HttpTransport:
    """GET ``base_url + path`` with the given headers; network errors become status 599."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, path: str, headers: dict[str, str]):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(self.base_url + path, headers=dict(headers or {}))
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except OSError:
            return 599, None


def landing_path(landing_root: str, path: str) -> str:
    """Where a response body lands: the request path under ``landing_root``, as a .json object."""
    clean = path.split("?")[0].strip("/")
    query = path.split("?", 1)[1].replace("=", "-").replace("&", "_") if "?" in path else ""
    return f"{landing_root.rstrip('/')}/{clean}{('_' + query) if query else ''}.json"


def fetch(
    requests: DataFrame,
    transport,
    headers: dict[str, str] | None = None,
    landing_root: str = "landing",
    path_col: str = "request_path",
    tasks: int = 16,
    attempts: int = 3,
    pause: float = 0.5,
) -> DataFrame:
    """One row per distinct requested path: landing path, status, body and fetch time.

    The paths are spread over ``tasks`` tasks.  A call that is refused for load or
    fails on the way (status 429 or 500 and above) is tried ``attempts`` times, with
    a pause that doubles; its last status is kept.
    """
    hdrs = dict(headers or {})
    paths = requests.select(F.col(path_col).alias("request_path")).where(F.col("request_path").isNotNull()).distinct().repartition(tasks)

    def run(batches):
        for pdf in batches:
            ps = list(pdf["request_path"])
            found, todo = {}, ps
            for attempt in range(attempts):
                if attempt:
                    time.sleep(pause * 2 ** (attempt - 1))
                got = transport.fetch_many(todo, hdrs) if hasattr(transport, "fetch_many") else [transport(p, hdrs) for p in todo]
                found |= dict(zip(todo, got, strict=True))
                todo = [p for p in todo if found[p][0] == 429 or found[p][0] >= 500]
                if not todo:
                    break
            results = [found[p] for p in ps]
            now = dt.datetime.now(dt.timezone.utc)
            yield pd.DataFrame(
                {
                    "request_path": ps,
                    "landing_path": [landing_path(landing_root, p) for p in ps],
                    "http_status": pd.array([int(s) for s, _ in results], dtype="Int32"),
                    "body": [b for _, b in results],
                    "fetched_at": [now] * len(ps),
                }
            )

    return paths.mapInPandas(run, FETCH_SCHEMA)


class _BodyWriter(DataSourceArrowWriter):
    """Writes every row's body at its landing path, from the task that holds the row."""

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        from pyarrow.fs import FileSystem

        for batch in iterator:
            for target, body in zip(batch.column("landing_path").to_pylist(), batch.column("body").to_pylist(), strict=True):
                system, path = FileSystem.from_uri(re.sub(r"^file:/+", "/", target))
                system.create_dir(path.rpartition("/")[0], recursive=True)
                with system.open_output_stream(path) as out:
                    out.write(body.encode())
        return WriterCommitMessage()


class LandedBodies(DataSource):
    """Sink that puts one file per row; Spark's own file sinks choose the file names themselves."""

    @classmethod
    def name(cls) -> str:
        return "landed_bodies"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _BodyWriter()


def land_bodies(fetched: DataFrame) -> None:
    """Write the body of every response at its ``landing_path``; responses without a body leave no file.

    The paths are absolute, or URIs of a file system that PyArrow knows and every
    executor reaches.  A body fetched again replaces the file.
    """
    fetched.sparkSession.dataSource.register(LandedBodies)
    landed = fetched.select("landing_path", "body").where(F.col("body").isNotNull())
    landed.write.format("landed_bodies").mode("append").save()


def links_of(fetched: DataFrame, link_fields: Sequence[str]) -> DataFrame:
    """Distinct link paths named by ``link_fields`` in the records under the first key of each body."""
    from tidewater.operators.nested import unwrap

    recs = unwrap(fetched).select(F.explode("records").alias("rec"))
    links = recs.select(F.explode(F.array(*[F.get_json_object("rec", f"$.{f}") for f in link_fields])).alias("request_path"))
    return links.where(F.col("request_path").isNotNull()).distinct()


def templated_links(fetched: DataFrame, templates: Sequence[str]) -> DataFrame:
    """Distinct child paths built from templates such as ``/audits/{auditId}/areas``, whose names are fields of the
    records under the first key of each body.  A record without one of the fields has no such child."""
    from tidewater.operators.nested import unwrap

    def filled(pattern: str) -> Column:
        return template(pattern, **{name: F.get_json_object("rec", f"$.{name}") for name in re.findall(r"{(.*?)}", pattern)})

    recs = unwrap(fetched).select(F.explode("records").alias("rec"))
    links = recs.select(F.explode(F.array(*map(filled, templates))).alias("request_path"))
    return links.where(F.col("request_path").isNotNull()).distinct()


def crawl(
    lists: DataFrame,
    transport,
    link_fields: Sequence[str],
    headers: dict[str, str] | None = None,
    landing_root: str = "landing",
    link_templates: Sequence[str] = (),
) -> DataFrame:
    """Fetch list pages, then every child endpoint that their records link to or that a template
    builds from their fields; all calls in one table.

    Every page and child is fetched once and saved; :func:`land_bodies` then writes
    the bodies as files.  Pages that could not be fetched are logged, since their
    children stay unknown.
    """
    pages = materialize(fetch(lists, transport, headers, landing_root).withColumn("level", F.lit(0)), "list-pages")
    if missing := pages.where((F.col("http_status") == 429) | (F.col("http_status") >= 500)).count():
        log.warning("%d list pages could not be fetched; their children are missing", missing)
    links = links_of(pages, link_fields) if link_fields else None
    if link_templates:
        built = templated_links(pages, link_templates)
        links = links.unionByName(built) if links else built
    if links is None:
        return pages
    children = materialize(fetch(links, transport, headers, landing_root).withColumn("level", F.lit(1)), "child-endpoints")
    return pages.unionByName(children)
