"""Relational building blocks: latest version per key, key lookups, column pruning and alignment, unions, JSON rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values (later columns break ties; nulls rank lowest).

    Implemented as a hash aggregate of ``max(struct(order..., row...))``, so a
    busy key is reduced map-side before the shuffle instead of being sorted
    whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def lookup_rows(table: DataFrame, key: str, requested: DataFrame, requested_key: str | None = None) -> DataFrame:
    """Whole ``table`` rows whose key is in the ``requested`` key table, each once.

    Keys are bound as data (a semi join), never spliced into query text; null
    keys never match.
    """
    rk = requested_key or key
    keys = requested.select(F.col(rk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return table.join(keys, table[key] == keys["_k"], "left_semi")


def lookup_values(table: DataFrame, key: str, values: Iterable, columns: Sequence[str]) -> DataFrame:
    """Rows whose key equals one of ``values`` (passed as literals, so the filter reaches the scan)."""
    vals = list(values)
    if not vals:
        return table.select(*columns).limit(0)
    return table.where(F.col(key).isin(vals)).select(*columns)


def empty_if_null(c) -> Column:
    """The text, or the empty string where it is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))


def drop_columns_matching(df: DataFrame, exact: Iterable[str], contains: Iterable[str]) -> DataFrame:
    """Drop the ``exact`` columns and every column whose name contains one of ``contains`` (case-sensitive)."""
    exact = set(exact)
    stems = list(contains)
    keep = [c for c in df.columns if c not in exact and not any(s in c for s in stems)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is null."""
    return df.na.drop(how="all")


def align_columns(df: DataFrame, columns: Sequence[str], fill=0) -> DataFrame:
    """Conform to ``columns``: missing ones become ``fill``, extras are dropped, order follows ``columns``."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in have else F.lit(fill).alias(c) for c in columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, padding columns a side lacks with nulls and keeping repeated rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def rows_to_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``json``: each row as one JSON object keyed by column name, nulls written as null."""
    body = F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return df.select(*keep, body.alias("json"))
