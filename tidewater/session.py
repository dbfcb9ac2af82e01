"""Session helpers: a tuned session builder and shared scratch locations.

Jobs that write intermediate tables (staging CSV, exports, index versions,
models, stream checkpoints) put them under the cluster's shared checkpoint
folder, read from ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, so tests run anywhere while a cluster
never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app: str = "tidewater", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, UTC time and Arrow transfer turned on."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))  # whole archives and long texts travel in batches
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh temporary
    folder is registered as the checkpoint folder; on a cluster the setting is
    required, since executors on other machines cannot see a local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def session_time_zone(spark: SparkSession) -> str:
    """The session's time zone, UTC when unset."""
    return spark.conf.get("spark.sql.session.timeZone", UTC) or UTC


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent steps concurrently from driver threads and return their results in order.

    Each step submits its own Spark jobs, so the scheduler overlaps them on the
    cluster (as MLlib's ``CrossValidator(parallelism=...)`` does for fits).
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files instead of recomputing, and
    they stay readable when executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
