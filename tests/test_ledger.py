import datetime as dt

from tests.oracle import duck
from tidewater.operators import ledger
from tidewater.plans import forum

UTC = dt.timezone.utc


def _replay(ledger_rows, requests):
    """Straightforward replay of the transition table, one request at a time."""
    state = {r[0]: list(r) + [0] for r in ledger_rows}
    seen = set()
    reqs = []
    for rid, name, flag, at in requests:
        if rid in seen:
            continue
        seen.add(rid)
        reqs.append((at, rid, name, (flag or "").strip().upper() if flag is not None else None))
    for at, rid, name, flag in sorted(reqs):
        if name not in state:
            state[name] = [name, 0, dt.datetime(1990, 1, 1, tzinfo=UTC), None, None, None, 0]
        s = state[name]
        status = s[3]
        if flag == "PRE" and status in (None, "COMPLETED"):
            if status == "COMPLETED":
                s[2] = s[4]
            s[1] += 1
            s[3], s[4], s[5] = "IN PROGRESS", at, None
        elif flag == "PRE" and status == "IN PROGRESS":
            s[5] = None
        elif flag == "POST" and status == "IN PROGRESS":
            s[3], s[5] = "COMPLETED", at
        else:
            s[6] += 1
    return state


def _us(v):
    return None if v is None else int(v.timestamp() * 1_000_000)


def test_ledger_update_equals_replay(spark, odd):
    got = {r.batch_name: r for r in forum.batch_ledger_update(spark, odd).collect()}
    ledger_rows = duck(odd, "SELECT * FROM batch_ledger")
    requests = duck(odd, "SELECT request_id, batch_name, flag, requested_at FROM batch_requests")
    want = _replay(ledger_rows, requests)
    assert set(got) == set(want)
    for name, s in want.items():
        g = got[name]
        assert (g.batch_run_id, g.batch_status, g.rejected_requests) == (s[1], s[3], s[6]), name
        assert [_us(g.last_extract_date), _us(g.batch_start_date), _us(g.batch_end_date)] == [_us(s[2]), _us(s[4]), _us(s[5])], name


def test_documented_sequence(spark):
    t = [f"2024-01-0{i}T00:00:00Z" for i in range(1, 6)]
    reqs = spark.createDataFrame(
        [(1, "b", "PRE", t[0]), (2, "b", "pre ", t[1]), (3, "b", "POST", t[2]), (4, "b", "POST", t[3]), (5, "b", "PRE", t[4]), (5, "b", "PRE", t[4])],
        "request_id long, batch_name string, flag string, at string",
    ).selectExpr("request_id", "batch_name", "flag", "to_timestamp(at) AS requested_at")
    empty = spark.createDataFrame([], ledger.LEDGER_SCHEMA)
    row = ledger.apply_requests(empty, reqs).collect()[0]
    assert row.batch_run_id == 2 and row.batch_status == "IN PROGRESS" and row.rejected_requests == 1
    assert row.last_extract_date == dt.datetime(2024, 1, 1) or row.last_extract_date.isoformat().startswith("2024-01-01")
    assert row.batch_end_date is None


def test_strict_mode_raises(spark, odd):
    import pytest

    with pytest.raises(ledger.RejectedRequests):
        forum.batch_ledger_update(spark, odd, strict=True)


def test_random_sequences_equal_replay(spark):
    import random

    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    statuses = [None, "COMPLETED", "IN PROGRESS", "FAILED"]
    ledger_rows = []
    for i in range(8):
        st = statuses[i % 4]
        start = t0 - dt.timedelta(days=3) if st else None
        ledger_rows.append((f"b{i}", 5, t0 - dt.timedelta(days=9), st, start, None))
    requests = []
    for rid in range(300):
        name = f"b{rnd.randrange(10)}"  # b8 and b9 are not in the ledger
        flag = rnd.choice(["PRE", "POST", " pre", "post ", "RESTART", None, "PRE", "POST"])
        at = t0 + dt.timedelta(hours=rnd.randrange(60))  # frequent ties in time
        requests.append((rid, name, flag, at))
    requests += requests[:5]  # repeated request ids count once
    ldf = spark.createDataFrame(ledger_rows, ledger.LEDGER_SCHEMA)
    rdf = spark.createDataFrame(requests, "request_id long, batch_name string, flag string, requested_at timestamp")
    got = {r.batch_name: r for r in ledger.apply_requests(ldf, rdf).collect()}
    want = _replay(ledger_rows, requests)
    assert set(got) == set(want)
    for name, s in want.items():
        g = got[name]
        assert (g.batch_run_id, g.batch_status, g.rejected_requests) == (s[1], s[3], s[6]), name
        assert [_us(g.last_extract_date), _us(g.batch_start_date), _us(g.batch_end_date)] == [_us(s[2]), _us(s[4]), _us(s[5])], name
