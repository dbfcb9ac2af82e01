"""Audit-management API jobs over landed responses (``api_responses``).

Entity tables come from the current list pages; bridge tables pair each parent
with the records of the current child response at one of its links.  Bridges
are written as headered UTF-8 CSV and returned as read back from that file.
``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import nested
from tidewater.operators.relational import union_by_name
from tidewater.session import run_parallel, scratch_path
from tidewater.sources import files
from tidewater.sources.tables import read_table


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses of the audit API: one row per fetched call."""
    return read_table(spark, root, "api_responses")


#: Fields of each entity's records that name a child endpoint.
CHILD_LINKS = {
    "audits": ["organisationalAreas", "workflowActions"],
    "findings": ["organisationalAreas"],
    "issues": ["organisationalAreas", "workflowActions", "metadataValues"],
}


def api_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Calls to repeat: child links never fetched, fetched without a body, or currently answered by an error."""
    r = responses(spark, root)
    links = reduce(
        DataFrame.union, [nested.entity_records(r, entity).select(F.explode(F.array(*fields)).alias("request_path")) for entity, fields in CHILD_LINKS.items()]
    )
    links = links.where("request_path is not null").distinct()
    tried = r.groupBy("request_path").agg(F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt_at"))
    current = nested.unwrap(nested.current_responses(r)).select("request_path", "is_error", "error_code")
    reason = F.when(F.col("attempts").isNull(), "missing").when(F.col("is_error").isNull(), "no_body").when(F.col("is_error"), "error")
    joined = links.join(tried, "request_path", "left").join(current, "request_path", "left").withColumn("reason", reason)
    attempts = F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts")
    return joined.where("reason is not null").select("request_path", "reason", "error_code", attempts, "last_attempt_at")


def write_bridge(df: DataFrame, path: str) -> DataFrame:
    """Write a bridge as headered UTF-8 CSV (replacing earlier output) and return the file read back."""
    files.write_csv(df, path)
    return files.read_csv(df.sparkSession, path, df.schema)


def _landed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_bridge(df, f"{scratch_path(spark, 'bridges')}/{name}")


def envelope_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response unwrapped: its records under the first key of ``result``, or its error code."""
    return nested.envelope_records(responses(spark, root))


def audit_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per audit from the current audit list pages, nested objects as dotted columns."""
    return nested.entity_records(responses(spark, root), "audits")


def finding_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per finding from the current finding list pages, the latest-fetched page winning."""
    return nested.entity_records(responses(spark, root), "findings")


def issue_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per issue from the current issue list pages, nested objects as dotted columns."""
    return nested.entity_records(responses(spark, root), "issues")


def audit_link_join(spark: SparkSession, root: str) -> DataFrame:
    """Each audit with the current response at its organisational-areas link."""
    r = responses(spark, root)
    return nested.link_join(nested.entity_records(r, "audits"), "auditId", "organisationalAreas", r)


@dataclass(frozen=True)
class BridgeSpec:
    """How one (entity, relation) pair becomes a bridge table.

    ``kind`` is ``ids`` (child id from the record's first field, paired with the
    parent id), ``records`` (typed child records with the parent id) or
    ``two_level`` (audit findings and their actions, with both ancestor ids).
    """

    entity: str
    relation: str
    parent_id: str
    kind: str
    out_child: str = "orgid"
    out_parent: str = ""
    schema: T.StructType | None = None


# The six bridges of the ingest: entity, relation, parent id, kind and output columns.
BRIDGE_SPECS = {
    ("audits", "organisationalAreas"): BridgeSpec("audits", "organisationalAreas", "auditId", "ids", "orgid", "auditid"),
    ("findings", "organisationalAreas"): BridgeSpec("findings", "organisationalAreas", "findingId", "ids", "orgid", "findingid"),
    ("issues", "organisationalAreas"): BridgeSpec("issues", "organisationalAreas", "issueId", "ids", "orgid", "issueid"),
    ("issues", "workflowActions"): BridgeSpec("issues", "workflowActions", "issueId", "records", out_parent="issueid", schema=nested.ACTION_SCHEMA),
    ("issues", "metadataValues"): BridgeSpec("issues", "metadataValues", "issueId", "records", out_parent="issueid", schema=nested.METADATA_SCHEMA),
    ("audits", "workflowActions"): BridgeSpec("audits", "workflowActions", "auditId", "two_level", out_parent="auditId"),
}


def build_bridge(r: DataFrame, entity: str, relation: str) -> DataFrame:
    """The bridge table of one (entity, relation) pair; an unknown pair is an error."""
    spec = BRIDGE_SPECS.get((entity, relation))
    if spec is None:
        raise ValueError(f"no bridge is defined for {entity}/{relation}")
    parents = nested.entity_records(r, spec.entity)
    if spec.kind == "ids":
        return nested.id_bridge(parents, spec.parent_id, spec.relation, r, spec.out_child, spec.out_parent)
    if spec.kind == "records":
        return nested.record_bridge(parents, spec.parent_id, spec.relation, r, spec.schema, spec.out_parent)
    return nested.two_level_bridge(parents, spec.parent_id, spec.relation, r, spec.out_parent)


def audit_area_bridge_frame(r: DataFrame) -> DataFrame:
    """(organisational area id, audit id) pairs from each audit's organisational-areas response."""
    return build_bridge(r, "audits", "organisationalAreas")


def audit_area_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Audit-to-area bridge, written as headered CSV and returned as read back."""
    return _landed(spark, audit_area_bridge_frame(responses(spark, root)), "audit_area")


def finding_area_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Finding-to-area bridge, written as headered CSV and returned as read back."""
    return _landed(spark, build_bridge(responses(spark, root), "findings", "organisationalAreas"), "finding_area")


def issue_area_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Issue-to-area bridge, written as headered CSV and returned as read back."""
    return _landed(spark, build_bridge(responses(spark, root), "issues", "organisationalAreas"), "issue_area")


def issue_action_frame(r: DataFrame) -> DataFrame:
    """Workflow action records per issue, each with the issue id; an error response gives an id-only row."""
    return build_bridge(r, "issues", "workflowActions")


def audit_action_frame(r: DataFrame) -> DataFrame:
    """Audit workflow actions: every action of every associated finding, with finding and audit ids."""
    return build_bridge(r, "audits", "workflowActions")


def issue_action_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Issue workflow-action bridge, written as headered CSV and returned as read back."""
    return _landed(spark, issue_action_frame(responses(spark, root)), "issue_action")


def issue_metadata_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Issue metadata-value bridge, written as headered CSV and returned as read back."""
    return _landed(spark, build_bridge(responses(spark, root), "issues", "metadataValues"), "issue_metadata")


def audit_action_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Two-level audit action bridge, written as headered CSV and returned as read back."""
    return _landed(spark, audit_action_frame(responses(spark, root)), "audit_action")


def workflow_actions_union(spark: SparkSession, root: str) -> DataFrame:
    """Issue and audit workflow actions in one table, matched by column name, padded with nulls."""
    r = responses(spark, root)
    return union_by_name([issue_action_frame(r), audit_action_frame(r)])


# ---------------------------------------------------------------- SQL statements of the same results

_CUR = """cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_path ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM api_responses WHERE body IS NOT NULL) WHERE rn = 1)"""


def _records(name: str, src: str) -> str:
    """CTEs giving ``name``: src columns plus first_key, error_code, pos and rec (JSON text) per record."""
    return f"""{name}_u AS (SELECT s.*, json_extract(s.body, '$.result') AS res,
                 json_keys(json_extract(s.body, '$.result'))[1] AS first_key FROM {src} s WHERE s.body IS NOT NULL),
{name}_l AS (SELECT *, CASE WHEN first_key <> 'error_Code' THEN json_extract(res, '$."' || first_key || '"') END AS lst,
                 CASE WHEN first_key = 'error_Code' THEN TRY_CAST(json_extract_string(res, '$.error_Code') AS INTEGER) END AS error_code
             FROM {name}_u),
{name} AS (
  SELECT * EXCLUDE (lst, res), NULL::BIGINT AS pos, NULL::VARCHAR AS rec FROM {name}_l WHERE first_key = 'error_Code'
  UNION ALL BY NAME
  SELECT * EXCLUDE (lst, res, i), i AS pos, json_extract(lst, '$[' || i || ']')::VARCHAR AS rec FROM (
    SELECT *, unnest(generate_series(0, json_array_length(lst)::BIGINT - 1)) AS i FROM {name}_l
    WHERE first_key <> 'error_Code' AND json_type(lst) = 'ARRAY' AND json_array_length(lst) > 0))"""


def _field(rec: str, name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "BIGINT":
        return f"CASE WHEN json_type({rec}, {path}) IN ('BIGINT', 'UBIGINT') THEN json_extract_string({rec}, {path})::BIGINT END AS \"{name}\""
    return f"json_extract_string({rec}, {path}) AS \"{name}\""


def _parents(entity: str, key: str, links: list[str]) -> str:
    cols = ", ".join(_field("rec", c, "VARCHAR") for c in links)
    return f"""{entity}_src AS (SELECT * FROM cur WHERE entity = '{entity}' AND relation IS NULL),
{_records(entity + '_r', entity + '_src')},
{entity} AS (SELECT * EXCLUDE (rn) FROM (
  SELECT {_field('rec', key, 'BIGINT')}, {cols},
         row_number() OVER (PARTITION BY {_field('rec', key, 'BIGINT').split(' AS ')[0]} ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM {entity}_r WHERE rec IS NOT NULL) WHERE rn = 1 AND "{key}" IS NOT NULL)"""


def _children(name: str, parents: str, key: str, link: str) -> str:
    return f"""{name}_src AS (SELECT p."{key}" AS pid, c.* FROM {parents} p JOIN cur c ON c.request_path = p."{link}"),
{_records(name, name + '_src')}"""


_ACTION_COLS = [(n, "BIGINT" if t.typeName() == "long" else "VARCHAR") for n, t in nested.ACTION_FIELDS]
_META_COLS = [(n, "BIGINT" if t.typeName() == "long" else "VARCHAR") for n, t in nested.METADATA_FIELDS]


def _typed(cols) -> str:
    return ", ".join(
        f"CASE WHEN first_key = 'error_Code' THEN NULL ELSE {_field('rec', n, k).split(' AS ')[0]} END::{k} AS \"{n}\"" for n, k in cols
    )


ENVELOPE_RECORDS_SQL = f"""
WITH {_records('e', 'api_responses')}
SELECT response_id, request_path, first_key, pos::INTEGER AS pos, rec AS record, error_code FROM e
"""

FINDING_FLATTEN_SQL = f"""
WITH {_CUR},
{_records('f_r', "(SELECT * FROM cur WHERE entity = 'findings' AND relation IS NULL)")}
SELECT * EXCLUDE (rn) FROM (
  SELECT {_field('rec', 'findingId', 'BIGINT')}, {_field('rec', 'auditId', 'BIGINT')}, {_field('rec', 'title', 'VARCHAR')},
         {_field('rec', 'severity', 'VARCHAR')}, {_field('rec', 'organisationalAreas', 'VARCHAR')},
         row_number() OVER (PARTITION BY {_field('rec', 'findingId', 'BIGINT').split(' AS ')[0]} ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM f_r WHERE rec IS NOT NULL) WHERE rn = 1 AND findingId IS NOT NULL
"""

AUDIT_LINK_JOIN_SQL = f"""
WITH {_CUR},
{_parents('audits', 'auditId', ['organisationalAreas', 'workflowActions'])}
SELECT a.auditId, a.organisationalAreas AS link, c.response_id, c.body FROM audits a LEFT JOIN cur c ON c.request_path = a.organisationalAreas
"""


def _area_bridge_sql(entity: str, key: str, out_parent: str) -> str:
    links = ["organisationalAreas"] + (["workflowActions"] if entity != "findings" else [])
    return f"""
WITH {_CUR},
{_parents(entity, key, links)},
{_children('ch', entity, key, 'organisationalAreas')}
SELECT CASE WHEN first_key = 'error_Code' THEN 0
            ELSE TRY_CAST(json_extract_string(rec, '$."' || json_keys(rec)[1] || '"') AS BIGINT) END AS orgid,
       pid AS {out_parent}
FROM ch WHERE first_key = 'error_Code' OR rec IS NOT NULL
"""


AUDIT_AREA_BRIDGE_SQL = _area_bridge_sql("audits", "auditId", "auditid")
FINDING_AREA_BRIDGE_SQL = _area_bridge_sql("findings", "findingId", "findingid")
ISSUE_AREA_BRIDGE_SQL = _area_bridge_sql("issues", "issueId", "issueid")


def _record_bridge_sql(link: str, cols) -> str:
    return f"""
WITH {_CUR},
{_parents('issues', 'issueId', ['organisationalAreas', 'workflowActions', 'metadataValues'])},
{_children('ch', 'issues', 'issueId', link)}
SELECT {_typed(cols)}, pid AS issueid
FROM ch WHERE first_key = 'error_Code' OR (first_key IN ('actions', 'values') AND rec IS NOT NULL)
"""


ISSUE_ACTION_BRIDGE_SQL = _record_bridge_sql("workflowActions", _ACTION_COLS)
ISSUE_METADATA_BRIDGE_SQL = _record_bridge_sql("metadataValues", _META_COLS)

_AUDIT_ACTIONS_BODY = f"""
{_CUR},
{_parents('audits', 'auditId', ['organisationalAreas', 'workflowActions'])},
{_children('ch', 'audits', 'auditId', 'workflowActions')},
fnd AS (SELECT pid, {_field('rec', 'findingID', 'BIGINT')}, json_extract(rec, '$.associatedActions') AS acts FROM ch
        WHERE first_key <> 'error_Code' AND rec IS NOT NULL),
act AS (SELECT pid, findingID, json_extract(acts, '$[' || i || ']')::VARCHAR AS rec, 'x' AS first_key FROM (
        SELECT *, unnest(generate_series(0, json_array_length(acts)::BIGINT - 1)) AS i FROM fnd
        WHERE json_type(acts) = 'ARRAY' AND json_array_length(acts) > 0)),
audit_actions AS (
  SELECT {_typed(_ACTION_COLS)}, findingID, pid AS auditId FROM act
  UNION ALL
  SELECT {', '.join(f'NULL::{k} AS "{n}"' for n, k in _ACTION_COLS)}, NULL::BIGINT AS findingID, pid AS auditId FROM ch WHERE first_key = 'error_Code')
"""

AUDIT_ACTION_BRIDGE_SQL = f"WITH {_AUDIT_ACTIONS_BODY} SELECT * FROM audit_actions"

WORKFLOW_ACTIONS_UNION_SQL = f"""
WITH {_AUDIT_ACTIONS_BODY},
ia AS ({ISSUE_ACTION_BRIDGE_SQL})
SELECT {', '.join(f'"{n}"' for n, _ in _ACTION_COLS)}, issueid, NULL::BIGINT AS findingID, NULL::BIGINT AS auditId FROM ia
UNION ALL
SELECT {', '.join(f'"{n}"' for n, _ in _ACTION_COLS)}, NULL::BIGINT AS issueid, findingID, auditId FROM audit_actions
"""


# ---------------------------------------------------------------- nightly ingest

INGEST_BATCH = "audits_ingest"
INGEST_NOW = "2024-04-15T00:00:00Z"


# Keys by which each loaded table's target is upserted.
INGEST_KEYS = {
    "audits": ["auditId"],
    "findings": ["findingId"],
    "issues": ["issueId"],
    ("audits", "organisationalAreas"): ["orgid", "auditid"],
    ("findings", "organisationalAreas"): ["orgid", "findingid"],
    ("issues", "organisationalAreas"): ["orgid", "issueid"],
    ("issues", "workflowActions"): ["issueid", "actionTypeId", "sequence"],
    ("issues", "metadataValues"): ["issueid", "metadataTypeId"],
    ("audits", "workflowActions"): ["auditId", "findingID", "actionTypeId", "sequence"],
}


def ingest_tables(r: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every table the ingest loads (three entity tables and the six bridges), with its target key."""
    out = {e: (nested.entity_records(r, e), INGEST_KEYS[e]) for e in ("audits", "findings", "issues")}
    for entity, relation in BRIDGE_SPECS:
        out[f"{entity}_{relation}"] = (build_bridge(r, entity, relation), INGEST_KEYS[(entity, relation)])
    return out


def api_ingest_load(spark: SparkSession, root: str, now: str = INGEST_NOW) -> DataFrame:
    """Nightly ingest: ledger PRE, entity and bridge tables via CSV staging into versioned targets, ledger POST.

    The ledger is first brought up to date with the scheduler's requests.
    Returns one row per loaded table: staged rows and target rows.
    """
    from tidewater.operators import ledger as ledger_ops
    from tidewater.operators.upsert import KeyedTable, VersionedTable, stage_to_target
    from tidewater.plans.forum import _ledger_step, load_staging

    work = scratch_path(spark, "api-ingest")
    store = VersionedTable(spark, f"{work}/ledger")
    current = ledger_ops.apply_requests(read_table(spark, root, "batch_ledger"), read_table(spark, root, "batch_requests"))
    _ledger_step(spark, store, INGEST_BATCH, "PRE", now, current)

    r = responses(spark, root).cache()

    def load(name, frame, keys):
        def run():
            landed = write_bridge(frame, f"{work}/landing/{name}")
            staged = load_staging(landed, f"{work}/staging/{name}")
            target = KeyedTable(spark, f"{work}/target/{name}", keys)
            stage_to_target(staged, target, INGEST_BATCH, name, frame.schema)
            return name, staged.count(), target.current().count()

        return run

    # the nine tables are independent, so their loads are submitted concurrently
    summary = run_parallel([load(n, f, k) for n, (f, k) in ingest_tables(r).items()], 4)
    r.unpersist()
    _ledger_step(spark, store, INGEST_BATCH, "POST", now)
    return spark.createDataFrame(summary, "table_name string, staged_rows long, target_rows long")
