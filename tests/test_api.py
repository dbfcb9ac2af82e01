import json

import pytest
from pyspark import TaskContext

from tests.conftest import table_dir
from tests.oracle import assert_same, canon, duck
from tidewater.plans import api

CASES = [
    (api.finding_flatten, api.FINDING_FLATTEN_SQL),
    (api.audit_link_join, api.AUDIT_LINK_JOIN_SQL),
    (api.audit_area_bridge, api.AUDIT_AREA_BRIDGE_SQL),
    (api.finding_area_bridge, api.FINDING_AREA_BRIDGE_SQL),
    (api.issue_area_bridge, api.ISSUE_AREA_BRIDGE_SQL),
    (api.issue_action_bridge, api.ISSUE_ACTION_BRIDGE_SQL),
    (api.issue_metadata_bridge, api.ISSUE_METADATA_BRIDGE_SQL),
    (api.audit_action_bridge, api.AUDIT_ACTION_BRIDGE_SQL),
    (api.workflow_actions_union, api.WORKFLOW_ACTIONS_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_api_jobs_match_sql(spark, job, sql, scale):
    root = table_dir(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelope_records_match_as_json(spark, scale):
    root = table_dir(scale)

    def norm(rows):
        return canon([(*r[:4], None if r[4] is None else json.dumps(json.loads(r[4]), sort_keys=True), r[5]) for r in rows])

    got = norm(api.envelope_records(spark, root).collect())
    want = norm(duck(root, api.ENVELOPE_RECORDS_SQL))
    assert got == want


def test_unexpected_first_key_fails(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from tidewater.operators import nested

    # made-up responses for the test: one issue list page and a child with an unknown first key
    rows = [
        (1, "issues", None, None, "/issues", "2024-01-01T00:00:00Z", 200, '{"result": {"issues": [{"issueId": 5, "workflowActions": "/i/5/wa"}]}}'),
        (2, "issues", "workflowActions", 5, "/i/5/wa", "2024-01-02T00:00:00Z", 200, '{"result": {"surprise": [{"a": 1}]}}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, entity string, relation string, parent_id long, request_path string, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp"))
    bridge = nested.record_bridge(nested.entity_records(df, "issues"), "issueId", "workflowActions", df, nested.ACTION_SCHEMA, "issueid")
    with pytest.raises((PySparkException, CapturedException)):
        bridge.collect()


def test_ingest_load_targets_hold_one_row_per_key(spark, sf001):
    out = {r.table_name: r for r in api.api_ingest_load(spark, sf001).collect()}
    assert set(out) == {"audits", "findings", "issues"} | {f"{e}_{r}" for e, r in api.BRIDGE_SPECS}
    assert out["audits"].target_rows == api.audit_flatten(spark, sf001).count()
    distinct_pairs = api.audit_area_bridge_frame(api.responses(spark, sf001)).distinct().count()
    assert out["audits_organisationalAreas"].target_rows == distinct_pairs


def test_unknown_bridge_pair_fails(spark, sf001):
    with pytest.raises(ValueError):
        api.build_bridge(api.responses(spark, sf001), "findings", "workflowActions")


def test_crawl_replays_every_reachable_endpoint(spark, sf001):
    from tidewater.sources.rest import crawl, fetch

    class Echo:
        def __call__(self, path, headers):
            return 200, '{"result": {"items": [{"link": "%s/child"}]}}' % path

    lists = spark.createDataFrame([("/a",), ("/b",), ("/a",)], "request_path string")
    got = {(r.request_path, r.level, r.http_status) for r in crawl(lists, Echo(), ["link"]).collect()}
    assert got == {("/a", 0, 200), ("/b", 0, 200), ("/a/child", 1, 200), ("/b/child", 1, 200)}
    one = fetch(lists, Echo(), {"X": "1"}, landing_root="/land").collect()
    assert sorted(r.landing_path for r in one) == ["/land/a.json", "/land/b.json"]


def test_every_body_lies_at_its_landing_path(spark, tmp_path):
    from tidewater.sources.rest import crawl, land_bodies

    class Pages:
        def __call__(self, path, headers):
            return (404, None) if path.endswith("/gone") else (200, '{"result": {"é": [{"link": "%s/x?p=1", "other": "/gone"}]}}' % path)

    lists = spark.createDataFrame([(f"/l{i}",) for i in range(20)], "request_path string")
    fetched = crawl(lists, Pages(), ["link", "other"], landing_root=f"file:{tmp_path}/land")
    land_bodies(fetched)
    rows = fetched.collect()
    files = {str(p): p.read_text(encoding="utf-8") for p in (tmp_path / "land").rglob("*.json")}
    assert len(rows) == 41 and files == {r["landing_path"].removeprefix("file:"): r["body"] for r in rows if r["body"] is not None}


def test_children_are_built_from_path_templates(spark):
    from tidewater.sources.rest import crawl

    class Records:
        def __call__(self, path, headers):
            return 200, '{"result": {"audits": [{"auditId": 7, "site": "n"}, {"auditId": 8}, {"auditId": 7, "site": "n"}]}}'

    lists = spark.createDataFrame([("/audits",)], "request_path string")
    got = crawl(lists, Records(), [], link_templates=["/audits/{auditId}/areas", "/sites/{site}/{auditId}"]).collect()
    assert sorted((r.level, r.request_path) for r in got) == [(0, "/audits"), (1, "/audits/7/areas"), (1, "/audits/8/areas"), (1, "/sites/n/7")]


def test_odd_envelopes_do_not_fail(spark):
    from tidewater.operators import nested

    # made-up bodies for the test: empty result, non-numeric error code, a record with no fields
    rows = [
        (1, "audits", None, None, "/a", "2024-01-01T00:00:00Z", 200, '{"result": {}}'),
        (2, "audits", None, None, "/b", "2024-01-01T00:00:00Z", 200, '{"result": {"error_Code": "E1"}}'),
        (3, "audits", None, None, "/c", "2024-01-01T00:00:00Z", 200, '{"result": {"audits": [{}, {"auditId": 9, "organisationalAreas": "/c/9"}]}}'),
        (4, "audits", "organisationalAreas", 9, "/c/9", "2024-01-02T00:00:00Z", 200, '{"result": {"areas": [{}, {"organisationalAreaId": "x"}, {"organisationalAreaId": 5}]}}'),
        (5, "audits", None, None, "/d", "2024-01-01T00:00:00Z", 200, "not json"),
    ]
    df = spark.createDataFrame(rows, "response_id long, entity string, relation string, parent_id long, request_path string, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp"))
    env = {(r.response_id, r.pos): (r.first_key, r.error_code) for r in nested.envelope_records(df).collect()}
    assert env[(2, None)] == ("error_Code", None) and (3, 1) in env and not any(k[0] in (1, 5) for k in env)
    bridge = nested.id_bridge(nested.entity_records(df, "audits"), "auditId", "organisationalAreas", df, "orgid", "auditid").collect()
    assert sorted(((r.orgid, r.auditid) for r in bridge), key=repr) == sorted([(None, 9), (None, 9), (5, 9)], key=repr)
    # an error envelope counts as an error whatever its code looks like
    later = spark.createDataFrame(
        [(6, "audits", "organisationalAreas", 9, "/c/9", "2024-01-03T00:00:00Z", 200, '{"result": {"error_Code": "E1"}}')],
        "response_id long, entity string, relation string, parent_id long, request_path string, fetched_at string, http_status int, body string",
    )
    df2 = df.unionByName(later.withColumn("fetched_at", later.fetched_at.cast("timestamp")))
    bridge2 = nested.id_bridge(nested.entity_records(df2, "audits"), "auditId", "organisationalAreas", df2, "orgid", "auditid").collect()
    assert [(r.orgid, r.auditid) for r in bridge2] == [(0, 9)]


def test_fetch_spreads_calls_and_tries_again(spark, tmp_path):
    from tidewater.sources.rest import fetch

    class Flaky:
        """Fails the first call of every path."""

        def __call__(self, path, headers):
            mark = tmp_path / path.strip("/")
            if not mark.exists():
                mark.touch()
                return 599, None
            return 200, str(TaskContext.get().partitionId())

    lists = spark.createDataFrame([(f"/p{i}",) for i in range(200)], "request_path string")
    got = fetch(lists, Flaky(), tasks=8, pause=0.01).collect()
    assert len(got) == 200 and {r["http_status"] for r in got} == {200}
    assert len({r["body"] for r in got}) == 8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refetch_list_follows_from_the_attempts(spark, scale):
    import json

    root = table_dir(scale)
    links = set()
    for flat, fields in ((api.audit_flatten, 2), (api.finding_flatten, 1), (api.issue_flatten, 3)):
        names = ["organisationalAreas", "workflowActions", "metadataValues"][:fields]
        links |= {link for r in flat(spark, root).select(*names).collect() for link in r if link is not None}
    tries = {}
    for r in api.responses(spark, root).collect():
        tries.setdefault(r["request_path"], []).append(r)
    want = {}
    for link in links:
        own = tries.get(link, [])
        bodies = [r for r in own if r["body"] is not None]
        last = max((r["fetched_at"] for r in own), default=None)
        if not bodies:
            want[link] = ("no_body" if own else "missing", None, len(own), last)
            continue
        result = json.loads(max(bodies, key=lambda r: (r["fetched_at"], r["response_id"]))["body"])["result"]
        if next(iter(result), None) == "error_Code":
            want[link] = ("error", result["error_Code"], len(own), last)
    assert {r[0]: tuple(r)[1:] for r in api.api_refetch_list(spark, root).collect()} == want != {}
