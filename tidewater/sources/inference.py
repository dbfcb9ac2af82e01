"""Read CSV whose columns are unknown: find each column's type from all of its values.

One aggregate over the text counts, per column, the values that are no whole
number and those that are no number at all.  A sample could miss the one value
that doesn't fit, and the column would then lose it.  Empty fields and ``NaN`` are
missing values and say nothing about the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered UTF-8 CSV with every field as text, null where it is missing."""
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw = spark.read.options(header=True, multiLine=True, inferSchema=False, **options).csv(path)
    return raw.select(*[F.when(~F.col(f"`{c}`").isin("", "NaN"), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def _misfits(value: Column, pattern: str, kind: str) -> Column:
    return F.count_if(value.isNotNull() & ~(value.rlike(pattern) & value.try_cast(kind).isNotNull()))


def infer_schema(text: DataFrame) -> T.StructType:
    """``bigint`` if every value is a whole number of 64 bits, else ``double`` if every value is a number, else ``string``;
    a column without values is ``string``."""
    at = [F.col(f"`{c}`") for c in text.columns]
    counted = text.agg(*[c for v in at for c in (F.count(v), _misfits(v, _WHOLE, "long"), _misfits(v, _NUMBER, "double"))]).first() if at else []
    kinds = []
    for i in range(len(at)):
        values, not_whole, not_number = counted[3 * i : 3 * i + 3]
        kinds.append(T.StringType() if not values or not_number else T.DoubleType() if not_whole else T.LongType())
    return T.StructType([T.StructField(c, k) for c, k in zip(text.columns, kinds, strict=True)])


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """The text table with its columns cast to the inferred types."""
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def column_report(table: DataFrame) -> DataFrame:
    """Position, name and type of every column, its missing values and how many different ones it has.

    Values are combined per column before they are shuffled, so a common value
    costs one row a task.
    """

    def written(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        return (value + 0.0 if isinstance(f.dataType, T.DoubleType) else value).cast("string")  # -0.0 is 0.0

    fields = table.schema.fields
    cells = table.select(F.posexplode(F.array(*[written(f) for f in fields])).alias("at", "value"))
    values = cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("at").agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"), F.count("value").alias("n_distinct"))
    names = table.sparkSession.createDataFrame([(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)], "at int, column_name string, inferred_type string")
    none = F.lit(0).cast("long")
    return names.join(F.broadcast(counts), "at", "left").select(
        (F.col("at") + 1).alias("position"), "column_name", "inferred_type", F.coalesce("n_missing", none).alias("n_missing"), F.coalesce("n_distinct", none).alias("n_distinct")
    )


def load_untyped_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Save the CSV at ``path`` as a typed Parquet table at ``target``, which must not exist, and report its columns."""
    text = read_csv_text(spark, path)
    typed(text, infer_schema(text)).write.parquet(target)
    return column_report(spark.read.parquet(target))
