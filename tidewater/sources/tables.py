"""Typed table reads.

Every table lives as ``<root>/<name>.parquet``.  Readers keep Spark's scan
lazy so that column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the trade and quote event tables: id, epoch-millisecond time, two values.
TRADES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)
QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
    ]
)

# Payload carried in the value bytes of the sensor topic.
SENSOR_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("col1", T.StringType()),
        T.StructField("col2", T.StringType()),
        T.StructField("col3", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Spark's column layout of a Kafka record.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet read of one table."""
    return spark.read.parquet(table_path(root, name))


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` by column name (casting where needed)."""
    return spark.read.parquet(path).to(schema)


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades with their declared schema."""
    return read_typed(spark, table_path(root, "trades"), TRADES_SCHEMA)


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes with their declared schema."""
    return read_typed(spark, table_path(root, "quotes"), QUOTES_SCHEMA)
