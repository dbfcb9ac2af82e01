"""Consume landed files exactly once into an index table, and retire them.

The stream's checkpoint remembers which files were read, and the file sink which
batches were written, so a restarted job neither repeats nor loses a row.  The
index keeps every version that arrived, with the name of its file; reading it takes
the latest per key.  Files are moved to the completed folder once the index has them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.relational import latest_by_key
from tidewater.operators.upsert import list_data_files, move_files


ORIGIN = "source_file"


def read_landed_json_stream(spark: SparkSession, in_progress: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON-lines files from ``in_progress``; ``source_file`` names each row's file."""
    reader = spark.readStream.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(in_progress).select("*", F.col("_metadata.file_name").alias(ORIGIN))


def start_landed_upsert(stream: DataFrame, index: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append the stream to the table at ``index``; without ``processing_time`` it drains what is landed and stops."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(index)


def current_rows(spark: SparkSession, index: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest version of every key in the index."""
    return latest_by_key(spark.read.parquet(index).drop(ORIGIN), list(keys), list(order))


def retire_processed(spark: SparkSession, index: str, in_progress: str, completed: str) -> int:
    """Move the files whose rows are in the index from ``in_progress`` to ``completed``, and those without rows; returns how many."""
    there = {p.rsplit("/", 1)[-1]: p for p in list_data_files(spark, in_progress)}
    if not there:
        return 0
    names = spark.createDataFrame([(n,) for n in there], f"{ORIGIN} string")
    kept = spark.read.parquet(index).select(ORIGIN)
    unread = [r[0] for r in names.join(kept, ORIGIN, "left_anti").collect()]
    if unread:
        rows = spark.read.text([there[n] for n in unread]).where(F.trim("value") != "")
        unread = [r[0] for r in rows.select("_metadata.file_name").distinct().collect()]
    return len(move_files(spark, [p for n, p in there.items() if n not in unread], completed))
