"""Feature preparation as Spark expressions and small fitted dictionaries.

Fitting reads only aggregates (min/max, mean/deviation, dictionaries) and every
transform is a projection or an equi-join with a dictionary, so preparation
scales with the data and nothing row-level passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.positions import global_position, position_in_group
from tidewater.session import materialize

#: A dictionary of more bytes than this is joined by a shuffle instead of a broadcast.
BROADCAST_BYTES = 20_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_unit(seed: int, key) -> Column:
    """A reproducible number in [0, 1) per key: the first 8 hex digits of MD5('<seed>:<key>') over 2^32.

    It depends only on the key, so splits do not change with partitioning or reruns.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def parse_date(text) -> Column:
    """``YYYY-MM-DD`` text to a date; null when missing or unparseable."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def date_features(df: DataFrame, column: str) -> DataFrame:
    """Replace a date-text column by ``month`` (1-12) and ``year``; null when unparseable."""
    d = parse_date(column)
    return df.withColumn("month", F.month(d)).withColumn("year", F.year(d)).drop(column)


def binarize(c, threshold: float) -> Column:
    """1 when ``c >= threshold``, 0 below it, null when null or NaN."""
    col = _col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(None)).otherwise((col >= F.lit(threshold)).cast("int"))


# ---------------------------------------------------------------- dictionaries


def sorted_dictionary(train: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Distinct non-null values of ``column`` in ``train``, numbered 0..k-1 in code-point order."""
    values = train.select(column).where(F.col(column).isNotNull()).distinct()
    return global_position(values, [column], code).withColumn(code, F.col(code).cast("int"))


def label_encode(df: DataFrame, column: str, dictionary: DataFrame, out: str, code: str = "code") -> DataFrame:
    """Code ``column`` with a fitted dictionary; values absent from it get k, nulls stay null."""
    k = dictionary.agg(F.count(F.lit(1)).cast("int").alias("_k"))
    coded = df.join(dictionary.withColumnRenamed(code, "_code"), column, "left").crossJoin(F.broadcast(k))
    return coded.select(
        *df.columns, F.when(F.col(column).isNull(), F.lit(None)).otherwise(F.coalesce("_code", "_k")).cast("int").alias(out)
    )


def indicator_names(columns: Sequence[str]) -> Column:
    """Sorted ``column_value`` names of a row's non-null values."""
    return F.array_sort(F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}_"), F.col(c))) for c in columns])))


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null ``column_value`` names over ``columns``, one row each (column ``name``)."""
    names = df.select(F.explode(indicator_names(columns)).alias("name"))
    return names.distinct()


def align_indicators(df: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """Split each row's indicator names into those in ``vocab`` (kept) and the rest (dropped), both sorted."""
    out = df
    kept, dropped = [], []
    for c in columns:
        name = F.concat(F.lit(f"{c}_"), F.col(c))
        known = vocab.select(F.col("name").alias(f"_v_{c}"), F.lit(True).alias(f"_in_{c}"))
        out = out.join(known, name == F.col(f"_v_{c}"), "left")
        kept.append(F.when(F.col(f"_in_{c}"), name))
        dropped.append(F.when(F.col(c).isNotNull() & F.col(f"_in_{c}").isNull(), name))
    return out.select(
        *df.columns,
        F.array_sort(F.array_compact(F.array(*kept))).alias("indicators"),
        F.array_sort(F.array_compact(F.array(*dropped))).alias("dropped"),
    )


def first_appearance_codes(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with the values of each of ``columns`` replaced by codes 0, 1, ... in the order of their first
    rows (by ``id_col``, which is unique); null gets -1.

    One pass over stacked (column, value, id) finds the first ids of all columns.  A short dictionary is
    broadcast; a long one, of free text, is joined by a shuffle in which nulls are dealt evenly.
    """
    stacked = df.select(
        id_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("val")) for c in columns])).alias("cv"),
    ).select(id_col, "cv.col", "cv.val")
    firsts = stacked.where(F.col("val").isNotNull()).groupBy("col", "val").agg(F.min(id_col).alias("_first"))
    coded = materialize(position_in_group(firsts, ["col"], ["_first"], "code"), "value-codes")
    sizes = {r["col"]: r["size"] for r in coded.groupBy("col").agg(F.sum(F.octet_length("val") + 16).alias("size")).collect()}  # a row per column
    out = df
    for c in columns:
        codes = coded.where(F.col("col") == c).select(F.col("val").alias("_val"), F.col("code").alias("_code"))
        value = F.col(c).cast("string")
        if sizes.get(c, 0) <= BROADCAST_BYTES:
            out = out.join(F.broadcast(codes), value == F.col("_val"), "left")
        else:
            deal = F.when(value.isNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(value))
            out = out.join(codes, (deal == F.xxhash64("_val")) & (value == F.col("_val")), "left")
        out = out.withColumn(c, F.coalesce("_code", F.lit(-1)).cast("int")).drop("_val", "_code")
    return out


# ---------------------------------------------------------------- scaling


def minmax_fit(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``<c>_min`` and ``<c>_max`` per feature, nulls ignored."""
    return train.agg(*[F.min(c).cast("double").alias(f"{c}_min") for c in columns], *[F.max(c).cast("double").alias(f"{c}_max") for c in columns])


def minmax_apply(df: DataFrame, stats: DataFrame, columns: Sequence[str], suffix: str = "_s") -> DataFrame:
    """(x - min) / (max - min), 0 when max equals min, null stays null; ``stats`` is one row."""
    j = df.crossJoin(F.broadcast(stats))
    scaled = [
        F.when(F.col(c).isNull(), F.lit(None))
        .when(F.col(f"{c}_max") == F.col(f"{c}_min"), F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"{c}_min")) / (F.col(f"{c}_max") - F.col(f"{c}_min")))
        .cast("double")
        .alias(f"{c}{suffix}")
        for c in columns
    ]
    return j.select(*df.columns, *scaled)


def nan_to_null(c) -> Column:
    """NaN as null, other values unchanged."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def standardize_fit(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation per feature over non-missing values (NaN is missing)."""
    return train.agg(
        *[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"{c}_mean") for c in columns],
        *[F.stddev_pop(nan_to_null(F.col(c).cast("double"))).alias(f"{c}_sd") for c in columns],
    )


def standardize_apply(df: DataFrame, stats: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """z = (x - mean) / sd, 0 when sd is 0, missing stays null."""
    j = df.crossJoin(F.broadcast(stats))
    z = [
        F.when(nan_to_null(F.col(c).cast("double")).isNull(), F.lit(None))
        .when(F.col(f"{c}_sd") == 0, F.lit(0.0))
        .otherwise((F.col(c).cast("double") - F.col(f"{c}_mean")) / F.col(f"{c}_sd"))
        .alias(c)
        for c in columns
    ]
    return j.select(*keep, *z)


def impute_mean(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Replace nulls by the column mean of non-null values; an all-null column stays null."""
    means = df.agg(*[F.avg(c).alias(f"{c}_mean") for c in columns])
    j = df.crossJoin(F.broadcast(means))
    return j.select(*keep, *[F.coalesce(F.col(c), F.col(f"{c}_mean")).alias(c) for c in columns])
