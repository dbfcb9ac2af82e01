"""Nested API documents: envelopes, flattening, link joins and parent/child bridge tables.

Responses are envelopes ``{"result": {<first key>: [records], ...}}``.  The
first key is read in document order from the raw text (``json_object_keys``),
the list under it is split into records as JSON text, and records are typed
with declared schemas.  Children are fetched responses whose ``request_path``
equals a parent's link; the current response per path is the latest fetched
non-null body (ties to the greatest response id).  Everything is a built-in
expression plus equi-joins, so the work stays in the JVM and spreads by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.relational import drop_empty_rows, latest_by_key

ERROR_KEY = "error_Code"

# The sixteen fields of a workflow action record, with their types.
ACTION_FIELDS = [
    ("actionTypeId", T.LongType()),
    ("sequence", T.LongType()),
    ("title", T.StringType()),
    ("instructions", T.StringType()),
    ("actioneeType", T.StringType()),
    ("actioneeUserId", T.LongType()),
    ("actioneeUserFirstName", T.StringType()),
    ("actioneeUserSurname", T.StringType()),
    ("actioneeGroupId", T.LongType()),
    ("actioneeGroupCode", T.StringType()),
    ("actioneeGroupTitle", T.StringType()),
    ("issuedDate", T.StringType()),
    ("targetDate", T.StringType()),
    ("completedDate", T.StringType()),
    ("status", T.StringType()),
    ("result", T.StringType()),
]
ACTION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ACTION_FIELDS])

# Metadata value records of an issue.
METADATA_FIELDS = [
    ("metadataTypeId", T.LongType()),
    ("title", T.StringType()),
    ("dataType", T.StringType()),
    ("fieldType", T.StringType()),
    ("displayLabel", T.StringType()),
    ("tooltip", T.StringType()),
    ("value", T.StringType()),
]
METADATA_SCHEMA = T.StructType([T.StructField(n, t) for n, t in METADATA_FIELDS])

# List-page records of the three entities.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("auditId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("owner", T.StructType([T.StructField("name", T.StringType()), T.StructField("email", T.StringType())])),
        T.StructField("location", T.StructType([T.StructField("site", T.StringType()), T.StructField("region", T.StringType())])),
        T.StructField("scheduledDate", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("organisationalAreas", T.StringType()),
        T.StructField("workflowActions", T.StringType()),
    ]
)
FINDING_SCHEMA = T.StructType(
    [
        T.StructField("findingId", T.LongType()),
        T.StructField("auditId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("organisationalAreas", T.StringType()),
    ]
)
ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("issueId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("raisedBy", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("raisedDate", T.StringType()),
        T.StructField("organisationalAreas", T.StringType()),
        T.StructField("workflowActions", T.StringType()),
        T.StructField("metadataValues", T.StringType()),
    ]
)
ENTITY_SCHEMAS = {"audits": AUDIT_SCHEMA, "findings": FINDING_SCHEMA, "issues": ISSUE_SCHEMA}
ENTITY_IDS = {"audits": "auditId", "findings": "findingId", "issues": "issueId"}


def _result(body: Column) -> Column:
    return F.get_json_object(body, "$.result")


def unwrap(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``first_key``, ``is_error``, ``records`` (array of JSON text) and ``error_code`` to each
    response with a body.

    The first key is the first key of ``result`` in document order.  When it is
    ``error_Code`` the response is an error: records are null and the code is set
    (null when it is not a number).
    """
    res = _result(F.col(body))
    members = F.from_json(res, "map<string,string>")
    first = F.try_element_at(F.json_object_keys(res), F.lit(1))
    out = responses.where(F.col(body).isNotNull()).withColumn("_res_map", members).withColumn("first_key", first)
    is_err = F.col("first_key") == F.lit(ERROR_KEY)
    listed = F.from_json(F.when(F.col("first_key").isNotNull(), F.element_at(F.col("_res_map"), F.col("first_key"))), "array<string>")
    return out.select(
        *responses.columns,
        "first_key",
        F.coalesce(is_err, F.lit(False)).alias("is_error"),
        F.when(~is_err, listed).alias("records"),
        F.when(is_err, F.element_at(F.col("_res_map"), F.lit(ERROR_KEY)).try_cast("int")).alias("error_code"),
    )


def envelope_records(responses: DataFrame) -> DataFrame:
    """One row per record under the first key (``pos`` from 0), or one error row per error envelope."""
    u = unwrap(responses)
    recs = u.where(F.col("first_key") != ERROR_KEY).select(
        "response_id", "request_path", "first_key", F.posexplode("records").alias("pos", "record"), F.lit(None).cast("int").alias("error_code")
    )
    errs = u.where(F.col("first_key") == ERROR_KEY).select(
        "response_id", "request_path", "first_key", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("record"), "error_code"
    )
    return recs.unionByName(errs)


def current_responses(responses: DataFrame) -> DataFrame:
    """Per request path, the latest fetched response with a non-null body (ties: greatest response id).

    Only ``(path, fetched_at, response_id)`` goes through the aggregate; the
    winning rows, bodies included, are then picked with a semi join on the id.
    """
    with_body = responses.where(F.col("body").isNotNull())
    winners = with_body.groupBy("request_path").agg(F.max(F.struct("fetched_at", "response_id")).alias("_m"))
    ids = winners.select(F.col("_m.response_id").alias("_rid"))
    return with_body.join(ids, with_body["response_id"] == ids["_rid"], "left_semi")


def _linked(responses: DataFrame, parents: DataFrame, link: str) -> DataFrame:
    """Responses whose path is one of the parents' links (the only ones a parent can reach)."""
    links = parents.select(F.col(link).alias("_link")).where(F.col("_link").isNotNull()).distinct()
    return responses.join(links, responses["request_path"] == links["_link"], "left_semi")


def flatten_struct(df: DataFrame, column: str, sep: str = ".") -> DataFrame:
    """Replace a struct column by its leaves as dotted columns (``owner.name``); arrays stay whole."""

    def leaves(prefix: str, dtype: T.StructType, path: str):
        for f in dtype.fields:
            name = f"{prefix}{sep}{f.name}" if prefix else f.name
            ref = f"{path}.`{f.name}`"
            if isinstance(f.dataType, T.StructType):
                yield from leaves(name, f.dataType, ref)
            else:
                yield F.col(ref).alias(name)

    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, *leaves("", df.schema[column].dataType, f"`{column}`"))


def entity_records(responses: DataFrame, entity: str) -> DataFrame:
    """Typed, flattened records of the current list pages of ``entity``; one row per entity id,
    a record found on several pages taking the latest-fetched page."""
    schema = ENTITY_SCHEMAS[entity]
    key = ENTITY_IDS[entity]
    pages = current_responses(responses.where((F.col("entity") == entity) & F.col("relation").isNull()))
    recs = envelope_records(pages).where(F.col("record").isNotNull())
    recs = recs.join(pages.select("response_id", "fetched_at"), "response_id")
    typed = recs.select("fetched_at", "response_id", "pos", F.from_json("record", schema).alias("r")).select(
        "fetched_at", "response_id", "pos", "r.*"
    )
    typed = typed.where(F.col(key).isNotNull())
    best = latest_by_key(typed, [key], ["fetched_at", "response_id", "pos"])
    flat = best.drop("fetched_at", "response_id", "pos")
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            flat = flatten_struct(flat, f.name)
    return flat


def link_join(parents: DataFrame, parent_id: str, link: str, responses: DataFrame) -> DataFrame:
    """Each parent with the current response at its link (null when never fetched or only null bodies)."""
    cur = current_responses(_linked(responses, parents, link)).select(F.col("request_path").alias("_path"), "response_id", "body")
    return parents.select(F.col(parent_id), F.col(link).alias("link")).join(cur, F.col("link") == F.col("_path"), "left").select(
        parent_id, "link", "response_id", "body"
    )


def _children(parents: DataFrame, parent_id: str, link: str, responses: DataFrame) -> DataFrame:
    cur = current_responses(_linked(responses, parents, link))
    joined = parents.select(F.col(parent_id).alias("_pid"), F.col(link).alias("_link")).join(
        cur.select("request_path", "body"), F.col("_link") == F.col("request_path")
    )
    return unwrap(joined.select("_pid", "request_path", "body"))


def id_bridge(parents: DataFrame, parent_id: str, link: str, responses: DataFrame, out_child: str, out_parent: str, error_child_id: int = 0) -> DataFrame:
    """``(child id, parent id)`` per record under the child's first key, the child id being the
    record's first field; an error envelope gives ``(error_child_id, parent id)``; an empty list none."""
    u = _children(parents, parent_id, link, responses)
    rec = u.select("_pid", "is_error", F.explode_outer("records").alias("rec"))
    first_key = F.try_element_at(F.json_object_keys("rec"), F.lit(1))
    first_val = F.when(first_key.isNotNull(), F.element_at(F.from_json("rec", "map<string,string>"), first_key))
    out = rec.where(F.col("rec").isNotNull() | F.col("is_error")).select(
        F.when(F.col("is_error"), F.lit(error_child_id)).otherwise(first_val.try_cast("long")).cast("long").alias(out_child),
        F.col("_pid").cast("long").alias(out_parent),
    )
    return drop_empty_rows(out)


def record_bridge(
    parents: DataFrame,
    parent_id: str,
    link: str,
    responses: DataFrame,
    schema: T.StructType,
    out_parent: str,
    allowed_keys: Sequence[str] = ("actions", "values"),
) -> DataFrame:
    """Each record under ``values`` or ``actions`` typed by ``schema`` with the parent id; an error
    envelope gives one row with only the parent id; any other first key fails the job."""
    u = _children(parents, parent_id, link, responses)
    allowed = F.col("first_key").isin(*allowed_keys) | (F.col("first_key") == ERROR_KEY)
    # The check sits in a projection, not a filter, so the optimizer cannot move it below the
    # join onto responses that belong to other links.
    unexpected = F.raise_error(F.concat(F.lit("unexpected first key: "), F.coalesce(F.col("first_key"), F.lit("null"))))
    checked_pid = F.when(allowed, F.col("_pid")).otherwise(unexpected.cast("long"))
    rec = u.select(checked_pid.alias("_pid"), "is_error", F.explode_outer("records").alias("rec"))
    rec = rec.where(F.col("rec").isNotNull() | F.col("is_error"))
    typed = rec.select(F.from_json("rec", schema).alias("r"), F.col("_pid").cast("long").alias(out_parent))
    return drop_empty_rows(typed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], out_parent))


def two_level_bridge(parents: DataFrame, parent_id: str, link: str, responses: DataFrame, out_parent: str = "auditId") -> DataFrame:
    """Audit workflow actions: every action of every associated finding, stamped with the finding id
    and the parent id; an error envelope gives one row with only the parent id."""
    u = _children(parents, parent_id, link, responses)
    finding_schema = T.StructType([T.StructField("findingID", T.LongType()), T.StructField("associatedActions", T.ArrayType(T.StringType()))])
    errs = u.where(F.col("is_error")).select(
        *[F.lit(None).cast(t).alias(n) for n, t in ACTION_FIELDS],
        F.lit(None).cast("long").alias("findingID"),
        F.col("_pid").cast("long").alias(out_parent),
    )
    findings = u.where(~F.col("is_error")).select("_pid", F.explode("records").alias("f"))
    findings = findings.select("_pid", F.from_json("f", finding_schema).alias("f"))
    actions = findings.select("_pid", F.col("f.findingID").alias("findingID"), F.explode("f.associatedActions").alias("a"))
    typed = actions.select(F.from_json("a", ACTION_SCHEMA).alias("r"), "findingID", F.col("_pid").cast("long").alias(out_parent))
    rows = typed.select(*[F.col(f"r.{n}").alias(n) for n, _ in ACTION_FIELDS], "findingID", out_parent)
    return drop_empty_rows(rows.unionByName(errs))
