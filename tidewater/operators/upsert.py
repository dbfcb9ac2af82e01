"""Keyed upserts into versioned tables.

A plain Parquet table cannot be updated in place, so an index or ledger is a
folder of numbered versions.  Writers always produce the next version from the
current one and never overwrite a path that is being read; readers take the
highest version that finished writing.  One writer per table is assumed.

A table that is upserted by key is split into parts by a hash of the key.  A new
version then holds only the parts that the batch's keys fall in; the others are
read from the versions that wrote them last.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.relational import latest_by_key

_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")
_PART_COLUMN = "tw_part"
_PART = re.compile(rf"^{_PART_COLUMN}=(\d+)-(\d+)$")
#: Average size from which a table is split further, and versions over which its parts may be spread.
PART_BYTES, MOST_VERSIONS = 256 << 20, 200


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _completed_folders(spark: SparkSession, root_path: str, pattern: re.Pattern) -> dict[int, str]:
    """Completed (``_SUCCESS``-marked) numbered folders under ``root_path``: number -> path."""
    fs, root = _fs(spark, root_path)
    out: dict[int, str] = {}
    if not fs.exists(root):
        return out
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for st in fs.listStatus(root):
        m = pattern.match(st.getPath().getName())
        if m and fs.exists(Path(st.getPath(), "_SUCCESS")):
            out.setdefault(int(m.group(1)), st.getPath().toString())
    return out


def _fresh_folder(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there yet, else a sibling with a random suffix (left-over
    folders of interrupted attempts are never deleted, only passed over)."""
    fs, p = _fs(spark, path)
    return path if not fs.exists(p) else f"{path}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table stored as ``<path>/v=<n>`` folders; the highest completed ``n`` is current."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        return sorted(_completed_folders(self.spark, self.path, _VERSION))

    def version_path(self, n: int) -> str:
        return _completed_folders(self.spark, self.path, _VERSION)[n]

    def current(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            if self.schema is None:
                raise FileNotFoundError(f"no version of {self.path}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.version_path(vs[-1]))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (the next number unless given) and return its number.

        A given version that is already complete is left as it is: steps that name their
        version (replays after a failure) produce the same content again.
        """
        vs = self.versions()
        n = version if version is not None else (vs[-1] + 1 if vs else 0)
        if n in vs:
            return n
        df.write.mode("errorifexists").parquet(_fresh_folder(self.spark, f"{self.path}/v={n}"))
        return n


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def keyed_upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    latest_wins: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by ``keys`` (nulls match nulls).

    Within ``incoming`` one row per key survives (greatest ``order`` when
    given); it replaces the current row with that key whole.  Current rows with
    other keys stay; nothing is deleted.  With ``latest_wins`` an incoming row
    replaces a current one only when its ``order`` values are not smaller, so
    batches may arrive out of order.  Applying the same incoming rows again
    changes nothing.
    """
    cols = current.columns
    inc = incoming.select(*cols)
    order = list(order) or [c for c in cols if c not in keys]
    if latest_wins:
        return latest_by_key(current.unionByName(inc), keys, order)
    inc = latest_by_key(inc, keys, order)
    inc_keys = inc.select(*keys)
    kept = current.join(inc_keys, _key_match(current, inc_keys, keys), "left_anti")
    return kept.unionByName(inc)


class KeyedTable:
    """A table with one row per key, stored as parts that each have versions of their own.

    Version ``n`` is the folder ``<path>/v=<n>`` with a folder ``tw_part=<parts>-<part>``
    for every part it wrote.  A version with another number of parts holds the whole
    table.  An empty table ``<path>/columns`` keeps names and types.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int | None = None, part_bytes: int = PART_BYTES):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.part_bytes = part_bytes

    def _layout(self) -> tuple[int, int, dict[int, str], int]:
        """Next version, number of parts, the current folder of each part, and how many versions they lie in."""
        versions = _completed_folders(self.spark, self.path, _VERSION)
        parts, folders, used = 0, {}, 0
        for n in sorted(versions, reverse=True):
            fs, folder = _fs(self.spark, versions[n])
            written = [(st.getPath().toString(), m) for st in fs.listStatus(folder) if (m := _PART.match(st.getPath().getName()))]
            own = int(written[0][1].group(1)) if written else parts
            if parts and own != parts:
                break
            parts, used = own, used + 1
            for path, m in written:
                folders.setdefault(int(m.group(2)), path)
        return max(versions, default=-1) + 1, parts, folders, used

    def _read(self, folders: Iterable[str]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/columns").schema
        folders = list(folders)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The table's rows; fails if nothing was ever loaded."""
        return self._read(self._layout()[2].values())

    def upsert(self, incoming: DataFrame, order: Sequence[str] = (), latest_wins: bool = False) -> int:
        """Apply :func:`keyed_upsert` and return the new version; only parts that hold one of the keys are rewritten.

        Once the parts have outgrown ``part_bytes`` on average, or lie in very many
        versions, the whole table is written again, in more parts if they are too large.
        """
        version, parts, folders, used = self._layout()
        fs, columns_written = _fs(self.spark, f"{self.path}/columns/_SUCCESS")
        if not fs.exists(columns_written):
            incoming.limit(0).write.mode("overwrite").parquet(f"{self.path}/columns")
        columns = self._read([]).schema
        incoming = incoming.select(*[F.col(f.name).cast(f.dataType) for f in columns])
        size = sum(fs.getContentSummary(_fs(self.spark, f)[1]).getLength() for f in folders.values())
        whole = not parts or used > MOST_VERSIONS or size > parts * self.part_bytes
        if whole:
            parts = max(parts or self.parts, 2 * size // self.part_bytes)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(parts))
        if not whole:
            touched = {r[0] for r in incoming.select(part).distinct().collect()}  # at most one number per part
            folders = {p: f for p, f in folders.items() if p in touched}
        merged = keyed_upsert(self._read(folders.values()), incoming, self.keys, order, latest_wins)
        named = merged.withColumn(_PART_COLUMN, F.concat(F.lit(f"{parts}-"), part))
        named.repartition(_PART_COLUMN).write.partitionBy(_PART_COLUMN).parquet(_fresh_folder(self.spark, f"{self.path}/v={version}"))
        return version


def document_id(keys: Sequence[str]):
    """A stable document id for a composite key: SHA-256 of the key as JSON (nulls kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"}), 256)


def move_files(spark: SparkSession, paths: Sequence[str], target_folder: str) -> list[str]:
    """Move files this job wrote into ``target_folder`` (a metadata rename; data never passes the driver)."""
    jvm = spark.sparkContext._jvm
    moved = []
    for src in paths:
        fs, sp = _fs(spark, src)
        tp = jvm.org.apache.hadoop.fs.Path(target_folder)
        if not fs.exists(tp):
            fs.mkdirs(tp)
        dst = jvm.org.apache.hadoop.fs.Path(tp, sp.getName())
        if fs.rename(sp, dst):
            moved.append(dst.toString())
    return moved


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder`` (hidden and marker files skipped)."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return [st.getPath().toString() for st in fs.listStatus(root) if st.isFile() and not st.getPath().getName().startswith(("_", "."))]


def stage_to_target(
    staged: DataFrame,
    target: KeyedTable,
    batch_name: str,
    task_name: str,
    target_schema: T.StructType | None = None,
) -> int:
    """Load a staging table into a keyed target under a batch and task name.

    Staged rows are cast to the target schema, stamped with the batch and task,
    reduced to one row per key, and upserted: a staged key replaces the target
    row, other target rows stay.  Returns the new target version.
    """
    cols = staged.columns if target_schema is None else [f.name for f in target_schema.fields if f.name not in ("batch_name", "task_name")]
    typed = staged.select(
        *[F.col(c).cast(target_schema[c].dataType) if target_schema is not None else F.col(c) for c in cols],
        F.lit(batch_name).alias("batch_name"),
        F.lit(task_name).alias("task_name"),
    )
    return target.upsert(typed)
