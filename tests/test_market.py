import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.operators import temporal
from tidewater.plans import market
from tidewater.sources.tables import QUOTES_SCHEMA, TRADES_SCHEMA

CASES = [
    (market.trade_asof_quote, market.TRADE_ASOF_QUOTE_SQL),
    (market.quote_asof_trade, market.QUOTE_ASOF_TRADE_SQL),
    (market.merge_trades_quotes, market.MERGE_TRADES_QUOTES_SQL),
    (market.quote_validity_intervals, market.QUOTE_VALIDITY_INTERVALS_SQL),
    (market.quote_interval_join, market.QUOTE_INTERVAL_JOIN_SQL),
    (market.trade_quote_forward_fill, market.TRADE_QUOTE_FORWARD_FILL_SQL),
    (market.trade_cost_report, market.TRADE_COST_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_jobs_match_sql(spark, job, sql, scale):
    from tests.conftest import table_dir

    root = table_dir(scale)
    assert_same(job(spark, root), root, sql)


T0 = 1546300800000


def _golden_inputs(spark):
    trades = spark.createDataFrame(
        [(10, T0, 37.50, 100.0), (10, T0 + 1000, 37.51, 100.0), (20, T0 + 4000, 12.67, 300.0), (10, T0 + 7000, 37.50, 200.0)],
        TRADES_SCHEMA,
    )
    quotes = spark.createDataFrame(
        [(10, T0 - 1000, 37.50, 37.51), (10, T0 + 2000, 37.51, 37.52), (10, T0 + 6000, 37.50, 37.51)], QUOTES_SCHEMA
    )
    return trades, quotes


def test_merge_reproduces_documented_example(spark):
    trades, quotes = _golden_inputs(spark)
    got = [tuple(r) for r in temporal.merge_asof(trades, quotes).orderBy("timestamp").collect()]
    assert got == [
        (10, T0 - 1000, 37.50, 37.51, None, None),
        (10, T0, 37.50, 37.51, 37.50, 100.0),
        (10, T0 + 1000, 37.50, 37.51, 37.51, 100.0),
        (10, T0 + 2000, 37.51, 37.52, 37.51, 100.0),
        (20, T0 + 4000, None, None, 12.67, 300.0),
        (10, T0 + 6000, 37.50, 37.51, 37.51, 100.0),
        (10, T0 + 7000, 37.50, 37.51, 37.50, 200.0),
    ]


def _brute_asof(trades, quotes):
    out = []
    for t in trades:
        best = None
        if t[0] is not None and t[1] is not None:
            for q in quotes:
                if q[0] == t[0] and q[1] is not None and q[1] <= t[1]:
                    k = (q[1], q[2] is not None, q[2] or 0.0, q[3] is not None, q[3] or 0.0)
                    if best is None or k > best[0]:
                        best = (k, q)
        out.append((*t, *(best[1][2:] if best else (None, None))))
    return sorted(out, key=repr)


def test_asof_equals_brute_force_across_ranges(spark):
    import random

    rnd = random.Random(7)
    trades = [(rnd.choice([1, 2, None]), rnd.choice([None] + list(range(0, 50_000, 700))), rnd.random(), 1.0) for _ in range(150)]
    quotes = [(rnd.choice([1, 2, None]), rnd.choice([None] + list(range(0, 50_000, 900))), rnd.choice([None, 1.0, 2.0]), rnd.random()) for _ in range(150)]
    tdf = spark.createDataFrame(trades, TRADES_SCHEMA)
    qdf = spark.createDataFrame(quotes, QUOTES_SCHEMA)
    for ranges in (1, 2, 7, 40, 150):
        got = sorted((tuple(r) for r in temporal.asof_join(tdf, qdf, "id", "timestamp", ("bid", "ask"), ranges).collect()), key=repr)
        assert got == _brute_asof(trades, quotes)


def test_ties_and_nulls(spark):
    trades = spark.createDataFrame([(1, 100, 5.0, 1.0), (None, 100, 6.0, 1.0), (1, None, 7.0, 1.0)], TRADES_SCHEMA)
    quotes = spark.createDataFrame([(1, 100, 1.0, 9.0), (1, 100, 2.0, None), (1, 50, None, 3.0)], QUOTES_SCHEMA)
    got = {r.price: (r.bid, r.ask) for r in temporal.asof_join(trades, quotes, "id", "timestamp", ("bid", "ask")).collect()}
    assert got == {5.0: (2.0, None), 6.0: (None, None), 7.0: (None, None)}
    merged = temporal.merge_asof(trades, quotes).collect()
    assert len(merged) == 6
    filled = sorted(tuple(r) for r in temporal.merge_forward_fill(trades, quotes).collect() if r.id == 1 and r.timestamp is not None)
    assert filled == sorted(
        [
            (1, 50, None, 3.0, None, None),
            (1, 100, 1.0, 9.0, 5.0, 1.0),
            (1, 100, 2.0, 9.0, 5.0, 1.0),
            (1, 100, 2.0, 9.0, 5.0, 1.0),
        ]
    )


def test_one_side_empty(spark):
    trades, quotes = _golden_inputs(spark)
    empty = spark.createDataFrame([], QUOTES_SCHEMA)
    rows = temporal.merge_asof(trades, empty).collect()
    assert len(rows) == 4 and all(r.bid is None for r in rows)


SMALL_RANGES = [
    (lambda t, q: temporal.asof_join(t, q, "id", "timestamp", ("bid", "ask"), ranges=90), market.TRADE_ASOF_QUOTE_SQL),
    (lambda t, q: temporal.merge_asof(t, q, ranges=90), market.MERGE_TRADES_QUOTES_SQL),
    (lambda t, q: temporal.validity_intervals(q, ranges=90), market.QUOTE_VALIDITY_INTERVALS_SQL),
    (lambda t, q: temporal.interval_join(t, q, ranges=90), market.QUOTE_INTERVAL_JOIN_SQL),
    (lambda t, q: temporal.merge_forward_fill(t, q, ranges=90), market.TRADE_QUOTE_FORWARD_FILL_SQL),
]


@pytest.mark.parametrize("case", range(len(SMALL_RANGES)))
def test_hot_keys_split_into_many_ranges_give_the_same_result(spark, case):
    from tests.conftest import table_dir
    from tidewater.sources.tables import read_quotes, read_trades

    root = table_dir("sf0.01")
    op, sql = SMALL_RANGES[case]
    assert_same(op(read_trades(spark, root), read_quotes(spark, root)), root, sql)


def _range_sizes(spark, rows, key, ranges):
    saved = temporal.in_ranges(spark.createDataFrame(rows, "id long, timestamp long"), "id", "timestamp", ranges)
    return [r["count"] for r in saved.where(F.col("id") == key).groupBy("_tw_range").count().collect()]


def test_ranges_split_a_busy_key(spark):
    sizes = _range_sizes(spark, [(7, t) for t in range(1000)] + [(1, 5), (1, 900)], 7, 10)
    assert len(sizes) >= 8 and max(sizes) <= 250 and sum(sizes) == 1000


def test_a_burst_in_one_key_leaves_the_others_alone(spark):
    steady = [(1, T0 + i * 300_000) for i in range(4000)]
    burst = [(2, T0 + i % 1000) for i in range(4000)]
    alone, beside = _range_sizes(spark, steady, 1, 8), _range_sizes(spark, steady + burst, 1, 16)
    assert len(beside) <= len(alone) + 2 and min(len(alone), len(beside)) >= 7


def test_rows_of_one_time_share_a_range(spark):
    assert len(_range_sizes(spark, [(1, T0)] * 500 + [(2, T0 + i) for i in range(500)], 1, 8)) == 1


def test_cost_report_days_are_utc_in_any_session(spark, sf001):
    rows = market.trade_cost_report(spark, sf001).select("id", "day", "n_trades")
    utc = sorted(map(tuple, rows.collect()), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, market.trade_cost_report(spark, sf001).select("id", "day", "n_trades").collect()), key=str) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
