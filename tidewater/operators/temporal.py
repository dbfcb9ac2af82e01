"""Time-series alignment: as-of joins, event merges, validity intervals, forward fill.

All operators share one plan shape, a prefix scan over ranges.  Rows with a
usable key and time are split into ranges of (key, time) with about equally
many rows each and saved with their range number, so a busy instrument, or one
burst of it, takes as many ranges as its rows fill and changes nothing for the
others.  Inside a range a running window answers "latest candidate at or before
this row".  Only the last key of a range can go on in the next one, so a single
row per range carries its latest values over; that table has as many rows as
there are ranges and is broadcast.

"Latest" is ``max(struct(time, v1, v2, ...))``: the greatest time wins, ties go
to the greatest first value, then the second, and nulls rank lowest.  Rows
whose key or time is null take no part and pass through with null matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

_R = "_tw_range"


def in_ranges(valid: DataFrame, key: str, time: str, ranges: int | None = None) -> DataFrame:
    """Save the rows with the number of their (key, time) range; numbers rise with key, then time.

    Rows of one key and time share a range.  There are as many ranges as shuffle
    partitions unless ``ranges`` says otherwise.
    """
    n = ranges or int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return materialize(valid.repartitionByRange(n, key, time).withColumn(_R, F.spark_partition_id()), "time-ranges")


def _range_edges(saved: DataFrame, key: str, last: bool, *values: Column) -> DataFrame:
    """One row per range: its last (or first) key with aggregates over the rows of that key."""
    per_key = saved.groupBy(_R, key).agg(*values)
    at_edge = Window.partitionBy(_R).orderBy(F.desc(key) if last else F.asc(key))
    return per_key.withColumn("_tw_n", F.row_number().over(at_edge)).where("_tw_n = 1").drop("_tw_n")


def _carried_over(saved: DataFrame, key: str, time: str, names: list[str]) -> DataFrame:
    """For each range that may go on with the last key of the range before it: that key and its latest candidates."""
    times = [F.max(F.when(F.col(n).isNotNull(), F.col(time))).alias(f"_t_{n}") for n in names]
    edges = _range_edges(saved, key, True, *times)
    # the few rows at those times hold the values
    at_time = {n: F.col(time) == F.col(f"_t_{n}") for n in names}
    rows = saved.join(F.broadcast(edges), [_R, key]).where(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in at_time.values()]))
    latest = rows.select(_R, *[F.max(F.when(c, F.col(n))).over(Window.partitionBy(_R)).alias(n) for n, c in at_time.items()]).distinct()
    so_far = Window.partitionBy(key).orderBy(_R)
    return (
        edges.select(_R, key)
        .join(latest, _R, "left")
        .select(F.lead(_R).over(Window.orderBy(_R)).alias(_R), key, *[F.max(n).over(so_far).alias(f"_carry_{n}") for n in names])
        .where(F.col(_R).isNotNull())
    )


def latest_at_or_before(rows: DataFrame, key: str, time: str, candidates: Mapping[str, Column], ranges: int | None = None) -> DataFrame:
    """Add one struct column per candidate: the greatest candidate struct offered
    by any row with the same ``key`` and a ``time`` at or before this row's.

    A candidate expression is a struct that starts with the time, or null where
    the row offers nothing.  Rows with a null key or time get null results and
    offer nothing.
    """
    names = list(candidates)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    saved = in_ranges(rows.where(usable), key, time, ranges)
    offered = saved.select("*", *[expr.alias(name) for name, expr in candidates.items()])
    in_range = Window.partitionBy(_R, key).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = offered.select(*saved.columns, *[F.max(name).over(in_range).alias(name) for name in names])
    joined = windowed.join(F.broadcast(_carried_over(offered, key, time, names)), [_R, key], "left")
    out = joined.select(*rows.columns, *[F.coalesce(F.col(n), F.col(f"_carry_{n}")).alias(n) for n in names])
    nulls = rows.where(~usable).select(*rows.columns, *[F.lit(None).cast(out.schema[n].dataType).alias(n) for n in names])
    return out.unionByName(nulls)


def next_later_time(rows: DataFrame, key: str, time: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the smallest ``time`` of the same ``key`` strictly after this row's.

    Rows sharing a key and time get the same value.  Rows with a null key or
    time get null and do not count as later rows of anything.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    saved = in_ranges(rows.where(usable), key, time, ranges)
    # Strictly-later rows within the range come first in descending order, so the frame only grows
    # and each row is added once.  Times are integral (epoch milliseconds): one unit is "strictly".
    after = Window.partitionBy(_R, key).orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, -1)
    windowed = saved.withColumn("_tw_next", F.min(time).over(after))
    # the next range starts later: rows of one time are never in two ranges
    first = _range_edges(saved, key, False, F.min(time).alias("_tw_carry"))
    carried = first.select(F.lag(_R).over(Window.orderBy(_R)).alias(_R), key, "_tw_carry").where(F.col(_R).isNotNull())
    joined = windowed.join(F.broadcast(carried), [_R, key], "left")
    out = joined.select(*rows.columns, F.coalesce("_tw_next", "_tw_carry").alias(out_col))
    nulls = rows.where(~usable).withColumn(out_col, F.lit(None).cast(out.schema[out_col].dataType))
    return out.unionByName(nulls)


def _tagged_union(left: DataFrame, right: DataFrame, key: str, time: str, left_values, right_values) -> DataFrame:
    """Stack both sides as ``key, time, left values, right values, _tw_side``, padding with typed nulls."""
    types = {c: left.schema[c].dataType for c in left_values}
    types.update({c: right.schema[c].dataType for c in right_values})

    def side(df, own, tag):
        return df.select(
            F.col(key),
            F.col(time),
            *[F.col(c) if c in own else F.lit(None).cast(types[c]).alias(c) for c in (*left_values, *right_values)],
            F.lit(tag).alias("_tw_side"),
        )

    return side(left, left_values, "L").unionByName(side(right, right_values, "R"))


def merge_asof(
    left: DataFrame,
    right: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    left_values: tuple[str, ...] = ("price", "quantity"),
    right_values: tuple[str, ...] = ("bid", "ask"),
    ranges: int | None = None,
) -> DataFrame:
    """One row per input row of either side, each carrying the latest row of both
    sides with the same key at or before its own time (its own row included).

    The latest row is taken whole, nulls included; ties at one time go to the
    greatest values in column order.  Columns: key, time, right values, left values.
    """
    events = _tagged_union(left, right, key, time, list(left_values), list(right_values))
    is_l = F.col("_tw_side") == "L"
    cands = {
        "_tw_l": F.when(is_l, F.struct(F.col(time).alias("t"), *[F.col(c) for c in left_values])),
        "_tw_r": F.when(~is_l, F.struct(F.col(time).alias("t"), *[F.col(c) for c in right_values])),
    }
    matched = latest_at_or_before(events, key, time, cands, ranges)
    return matched.select(
        key,
        time,
        *[F.when(is_l, F.col(f"_tw_r.{c}")).otherwise(F.col(c)).alias(c) for c in right_values],
        *[F.when(is_l, F.col(c)).otherwise(F.col(f"_tw_l.{c}")).alias(c) for c in left_values],
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_values: tuple[str, ...],
    ranges: int | None = None,
) -> DataFrame:
    """Every left row with the values of the latest right row of the same key at or before it.

    Backward and inclusive; the matched right row is taken whole; ties at one
    time go to the greatest values in column order.  Left rows are kept once
    each, repeated rows included.
    """
    left_values = [c for c in left.columns if c not in (key, time)]
    events = _tagged_union(left, right.select(key, time, *right_values), key, time, left_values, list(right_values))
    is_l = F.col("_tw_side") == "L"
    cands = {"_tw_r": F.when(~is_l, F.struct(F.col(time).alias("t"), *[F.col(c) for c in right_values]))}
    matched = latest_at_or_before(events, key, time, cands, ranges).where(is_l)
    return matched.select(key, time, *left_values, *[F.col(f"_tw_r.{c}").alias(c) for c in right_values])


def forward_fill(
    events: DataFrame,
    key: str,
    time: str,
    value_cols: tuple[str, ...],
    ranges: int | None = None,
) -> DataFrame:
    """Fill each value column separately with the last non-null value of the same key.

    A row keeps its own non-null value; a null takes the value of the row with
    the greatest time at or before its own among rows where that column is not
    null (ties: the greatest value).  Rows with a null key or time stay unfilled.
    """
    cands = {
        f"_tw_f_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("t"), F.col(c).alias("v")))
        for c in value_cols
    }
    filled = latest_at_or_before(events, key, time, cands, ranges)
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"_tw_f_{c}.v")).alias(c) if c in value_cols else F.col(c)
            for c in events.columns
        ]
    )


def merge_forward_fill(
    left: DataFrame,
    right: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    left_values: tuple[str, ...] = ("price", "quantity"),
    right_values: tuple[str, ...] = ("bid", "ask"),
    ranges: int | None = None,
) -> DataFrame:
    """Union both sides (padding the other side's values with null), then forward-fill every value column."""
    events = _tagged_union(left, right, key, time, list(left_values), list(right_values))
    events = events.select(key, time, *right_values, *left_values)
    return forward_fill(events, key, time, tuple(right_values) + tuple(left_values), ranges)


def validity_intervals(
    quotes: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    out_col: str = "next_timestamp",
    ranges: int | None = None,
) -> DataFrame:
    """Each row with the time of the next later row of its key: the end of its validity interval."""
    return next_later_time(quotes, key, time, out_col, ranges)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    interval_values: tuple[str, ...] = ("bid", "ask"),
    ranges: int | None = None,
) -> DataFrame:
    """Left-join each point to every interval row ``[start, next start)`` of its key that contains it.

    Interval rows sharing a start share the interval, so a point matches all of
    them.  Instead of a range predicate (quadratic per key) the start of the
    containing interval is found with the running as-of step, then the rows
    are attached with an equi-join on ``(key, start)``.
    """
    point_cols = [c for c in points.columns]
    iv = validity_intervals(intervals.select(key, time, *interval_values), key, time, "next_quote_timestamp", ranges)
    iv = iv.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    starts = intervals.select(key, time).where(F.col(key).isNotNull() & F.col(time).isNotNull())
    located = asof_join(points, starts.withColumn("quote_timestamp", F.col(time)), key, time, ("quote_timestamp",), ranges)
    right = iv.select(
        F.col(key).alias("_tw_k"),
        F.col(time).alias("_tw_start"),
        "next_quote_timestamp",
        *interval_values,
    )
    joined = located.join(
        right,
        (F.col(key) == F.col("_tw_k")) & (F.col("quote_timestamp") == F.col("_tw_start")),
        "left",
    )
    return joined.select(
        *point_cols,
        F.when(F.col("_tw_k").isNotNull(), F.col("quote_timestamp")).alias("quote_timestamp"),
        "next_quote_timestamp",
        *interval_values,
    )
