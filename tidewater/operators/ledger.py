"""Batch-control ledger: one row per batch name holding its run id, high-water mark, status and run times.

Scheduler requests (PRE opens a run, POST closes it) are applied in time order
per batch name.  Transitions:

=============  ====  ===========  ========  ===================  =====  =====
status         flag  new status   run id    high-water mark      start  end
=============  ====  ===========  ========  ===================  =====  =====
null           PRE   IN PROGRESS  +1        kept                 now    null
COMPLETED      PRE   IN PROGRESS  +1        previous start       now    null
IN PROGRESS    PRE   IN PROGRESS  kept      kept                 kept   null
IN PROGRESS    POST  COMPLETED    kept      kept                 kept   now
anything else        rejected: nothing changes
=============  ====  ===========  ========  ===================  =====  =====

A name missing from the ledger is first created with run id 0, mark
1990-01-01 00:00 UTC and null status and dates.

The sequence is resolved with window functions, without replaying it row by
row: a PRE is always accepted (unless the stored status is unknown), so the
status before any request follows from the previous PRE/POST request alone,
and a POST is accepted exactly when the previous PRE/POST request is a PRE (or,
for the first request, when the stored status is IN PROGRESS).  Run ids,
marks, start and end times then come from counts and "last value" aggregates
per batch name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_name", T.StringType()),
        T.StructField("batch_run_id", T.IntegerType()),
        T.StructField("last_extract_date", T.TimestampType()),
        T.StructField("batch_status", T.StringType()),
        T.StructField("batch_start_date", T.TimestampType()),
        T.StructField("batch_end_date", T.TimestampType()),
    ]
)
RESULT_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("rejected_requests", T.LongType())])

INITIAL_MARK = "1990-01-01T00:00:00Z"
IN_PROGRESS = "IN PROGRESS"
COMPLETED = "COMPLETED"


class RejectedRequests(RuntimeError):
    """Raised in strict mode when any request could not be applied."""


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests sharing a request id count once (such rows are copies); flags are trimmed and upper-cased."""
    return requests.select("request_id", "batch_name", F.upper(F.trim("flag")).alias("flag"), "requested_at").distinct()


def apply_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Final ledger state per batch name (in the ledger or the requests) plus its rejected-request count."""
    reqs = normalize_requests(requests)
    ledger = ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
    new_names = reqs.select("batch_name").distinct().join(ledger.select("batch_name"), "batch_name", "left_anti")
    created = new_names.select(
        "batch_name",
        F.lit(0).cast("int").alias("batch_run_id"),
        F.to_timestamp(F.lit(INITIAL_MARK)).alias("last_extract_date"),
        F.lit(None).cast("string").alias("batch_status"),
        F.lit(None).cast("timestamp").alias("batch_start_date"),
        F.lit(None).cast("timestamp").alias("batch_end_date"),
    )
    base = ledger.unionByName(created)

    s0 = F.col("s0")
    known = s0.isNull() | s0.isin(IN_PROGRESS, COMPLETED)
    joined = reqs.join(base.select("batch_name", F.col("batch_status").alias("s0"), F.col("batch_start_date").alias("start0")), "batch_name")
    usable = F.col("flag").isin("PRE", "POST") & known
    invalid = joined.where(~usable | usable.isNull()).groupBy("batch_name").agg(F.count(F.lit(1)).alias("_invalid"))

    order = Window.partitionBy("batch_name").orderBy("requested_at", "request_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    is_pre = F.col("flag") == "PRE"
    v = joined.where(usable)
    v = v.withColumn("prev_flag", F.lag("flag").over(order))
    v = v.withColumn("pre_before", F.coalesce(F.sum(is_pre.cast("int")).over(before), F.lit(0)))
    prev = F.col("prev_flag")
    after_posts_only = F.when(s0.isNull(), F.lit(None).cast("string")).otherwise(F.lit(COMPLETED))
    status_before = (
        F.when(prev.isNull(), s0)
        .when(prev == "PRE", F.lit(IN_PROGRESS))
        .when(F.col("pre_before") > 0, F.lit(COMPLETED))
        .otherwise(after_posts_only)
    )
    v = v.withColumn("status_before", status_before)
    accepted_post = ~is_pre & ((prev == "PRE") | (prev.isNull() & (s0 == IN_PROGRESS)))
    v = v.withColumn("accepted", is_pre | F.coalesce(accepted_post, F.lit(False)))
    new_run = is_pre & (F.col("status_before").isNull() | (F.col("status_before") == COMPLETED))
    v = v.withColumn("new_run", new_run)
    v = v.withColumn("prev_start", F.coalesce(F.last(F.when(F.col("new_run"), F.col("requested_at")), ignorenulls=True).over(before), F.col("start0")))
    ordkey = F.struct(F.col("requested_at"), F.col("request_id"))
    status_after = (
        F.when(is_pre, F.lit(IN_PROGRESS))
        .when(F.col("accepted"), F.lit(COMPLETED))
        .when(F.col("pre_before") > 0, F.lit(COMPLETED))
        .otherwise(after_posts_only)
    )
    agg = v.groupBy("batch_name").agg(
        F.count_if(F.col("new_run")).alias("_runs"),
        F.max(F.when(F.col("new_run"), F.col("requested_at"))).alias("_start"),
        F.max(F.when(F.col("new_run") & (F.col("status_before") == COMPLETED), F.struct(ordkey.alias("o"), F.col("prev_start").alias("v")))).alias("_mark"),
        F.max(F.struct(ordkey.alias("o"), status_after.alias("v"))).alias("_status"),
        F.max(F.when(F.col("accepted"), F.struct(ordkey.alias("o"), F.when(~is_pre, F.col("requested_at")).alias("v")))).alias("_end"),
        F.count_if(~F.col("accepted")).alias("_rejected_posts"),
    )
    out = base.join(agg, "batch_name", "left").join(invalid, "batch_name", "left")
    touched = F.col("_status").isNotNull()
    return out.select(
        "batch_name",
        (F.col("batch_run_id") + F.coalesce(F.col("_runs"), F.lit(0))).cast("int").alias("batch_run_id"),
        F.when(F.col("_mark").isNotNull(), F.col("_mark.v")).otherwise(F.col("last_extract_date")).alias("last_extract_date"),
        F.when(touched, F.col("_status.v")).otherwise(F.col("batch_status")).alias("batch_status"),
        F.coalesce(F.col("_start"), F.col("batch_start_date")).alias("batch_start_date"),
        F.when(F.col("_end").isNotNull(), F.col("_end.v")).otherwise(F.col("batch_end_date")).alias("batch_end_date"),
        (F.coalesce(F.col("_rejected_posts"), F.lit(0)) + F.coalesce(F.col("_invalid"), F.lit(0))).cast("long").alias("rejected_requests"),
    )


def assert_no_rejections(result: DataFrame) -> DataFrame:
    """Strict mode: raise when any request was rejected; otherwise return ``result`` unchanged."""
    bad = result.where(F.col("rejected_requests") > 0).select("batch_name", "rejected_requests").limit(20).collect()
    if bad:
        raise RejectedRequests(f"rejected scheduler requests: {[(r[0], r[1]) for r in bad]}")
    return result


def single_request(spark, batch_name: str, flag: str, now: str, request_id: int = 0) -> DataFrame:
    """A one-row request table: ``flag`` for ``batch_name`` at ``now`` (ISO text with zone)."""
    return spark.createDataFrame([(request_id, batch_name, flag)], "request_id long, batch_name string, flag string").withColumn(
        "requested_at", F.to_timestamp(F.lit(now))
    )
