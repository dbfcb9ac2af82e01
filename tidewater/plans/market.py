"""Market event jobs: align trades with quotes.

Each job reads the ``trades`` and ``quotes`` tables with their declared schemas
(``id bigint, timestamp bigint`` epoch milliseconds, two doubles) and applies
one of the temporal operators.  The ``*_SQL`` constants state the same results
as plain SQL over the two tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.marks import utc_date
from tidewater.operators import temporal
from tidewater.sources.tables import read_quotes, read_trades


def merge_trades_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One event table: every trade and quote with the latest trade and quote of its instrument as of its time."""
    merged = temporal.merge_asof(read_trades(spark, root), read_quotes(spark, root))
    return merged.orderBy("timestamp")


def trade_asof_quote(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the latest quote of its instrument at or before it."""
    return temporal.asof_join(read_trades(spark, root), read_quotes(spark, root), "id", "timestamp", ("bid", "ask"))


def quote_asof_trade(spark: SparkSession, root: str) -> DataFrame:
    """Every quote with the latest trade of its instrument at or before it."""
    return temporal.asof_join(read_quotes(spark, root), read_trades(spark, root), "id", "timestamp", ("price", "quantity"))


def quote_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every quote with the time of the next later quote of its instrument."""
    return temporal.validity_intervals(read_quotes(spark, root))


def quote_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Each trade left-joined to the quotes whose validity interval contains it."""
    return temporal.interval_join(read_trades(spark, root), read_quotes(spark, root))


def trade_quote_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes merged, each price column filled forward per instrument."""
    return temporal.merge_forward_fill(read_trades(spark, root), read_quotes(spark, root))


# Latest quote per trade: the best quote per (id, time) by bid then ask, then an as-of join.
TRADE_ASOF_QUOTE_SQL = """
WITH qbest AS (
  SELECT id, timestamp, bid, ask FROM (
    SELECT *, row_number() OVER (PARTITION BY id, timestamp ORDER BY bid DESC NULLS LAST, ask DESC NULLS LAST) AS rn
    FROM quotes WHERE id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1)
SELECT t.id, t.timestamp, t.price, t.quantity, q.bid, q.ask
FROM trades t ASOF LEFT JOIN qbest q ON t.id = q.id AND t.timestamp >= q.timestamp
"""

# Latest trade per quote, the mirror of the above.
QUOTE_ASOF_TRADE_SQL = """
WITH tbest AS (
  SELECT id, timestamp, price, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY id, timestamp ORDER BY price DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM trades WHERE id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1)
SELECT q.id, q.timestamp, q.bid, q.ask, t.price, t.quantity
FROM quotes q ASOF LEFT JOIN tbest t ON q.id = t.id AND q.timestamp >= t.timestamp
"""

# Both as-of directions stacked: one row per input event.
MERGE_TRADES_QUOTES_SQL = f"""
SELECT id, timestamp, bid, ask, price, quantity FROM ({TRADE_ASOF_QUOTE_SQL})
UNION ALL
SELECT id, timestamp, bid, ask, price, quantity FROM ({QUOTE_ASOF_TRADE_SQL})
ORDER BY timestamp NULLS FIRST
"""

# Next strictly later quote time of the same instrument.
QUOTE_VALIDITY_INTERVALS_SQL = """
SELECT q.id, q.timestamp, q.bid, q.ask,
       (SELECT min(q2.timestamp) FROM quotes q2
         WHERE q2.id = q.id AND q2.timestamp > q.timestamp) AS next_timestamp
FROM quotes q
"""

# Range join of each trade to the quote intervals [start, next start) of its instrument.
QUOTE_INTERVAL_JOIN_SQL = """
WITH iv AS (
  SELECT q.id, q.timestamp AS qt, q.bid, q.ask,
         (SELECT min(q2.timestamp) FROM quotes q2
           WHERE q2.id = q.id AND q2.timestamp > q.timestamp) AS nt
  FROM quotes q WHERE q.id IS NOT NULL AND q.timestamp IS NOT NULL)
SELECT t.id, t.timestamp, t.price, t.quantity,
       iv.qt AS quote_timestamp, iv.nt AS next_quote_timestamp, iv.bid, iv.ask
FROM trades t LEFT JOIN iv
  ON t.id = iv.id AND t.timestamp >= iv.qt AND (iv.nt IS NULL OR t.timestamp < iv.nt)
"""

# Per-column forward fill over the stacked events: the greatest non-null value at the latest time.
TRADE_QUOTE_FORWARD_FILL_SQL = """
WITH ev AS (
  SELECT id, timestamp, NULL::DOUBLE AS bid, NULL::DOUBLE AS ask, price, quantity FROM trades
  UNION ALL
  SELECT id, timestamp, bid, ask, NULL::DOUBLE, NULL::DOUBLE FROM quotes),
ok AS (SELECT * FROM ev WHERE id IS NOT NULL AND timestamp IS NOT NULL),
fb AS (SELECT id, timestamp, max(bid) AS v FROM ok WHERE bid IS NOT NULL GROUP BY id, timestamp),
fa AS (SELECT id, timestamp, max(ask) AS v FROM ok WHERE ask IS NOT NULL GROUP BY id, timestamp),
fp AS (SELECT id, timestamp, max(price) AS v FROM ok WHERE price IS NOT NULL GROUP BY id, timestamp),
fq AS (SELECT id, timestamp, max(quantity) AS v FROM ok WHERE quantity IS NOT NULL GROUP BY id, timestamp)
SELECT e.id, e.timestamp,
       coalesce(e.bid, b.v) AS bid, coalesce(e.ask, a.v) AS ask,
       coalesce(e.price, p.v) AS price, coalesce(e.quantity, q.v) AS quantity
FROM ok e
ASOF LEFT JOIN fb b ON e.id = b.id AND e.timestamp >= b.timestamp
ASOF LEFT JOIN fa a ON e.id = a.id AND e.timestamp >= a.timestamp
ASOF LEFT JOIN fp p ON e.id = p.id AND e.timestamp >= p.timestamp
ASOF LEFT JOIN fq q ON e.id = q.id AND e.timestamp >= q.timestamp
UNION ALL
SELECT * FROM ev WHERE id IS NULL OR timestamp IS NULL
"""


def trade_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and UTC day: trades, volume, volume-weighted price, and how far prices were from the quote of the moment."""

    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    values = ("price", "quantity", "bid", "ask")
    trades = trade_asof_quote(spark, root).select("id", "timestamp", *[known(c).alias(c) for c in values]).dropna(subset=["id", "timestamp", "price", "quantity"])
    quoted, price = F.col("bid").isNotNull() & F.col("ask").isNotNull(), F.col("price")
    outside = (price < F.least("bid", "ask")) | (price > F.greatest("bid", "ask"))
    return trades.groupBy("id", utc_date(F.timestamp_millis("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("quantity").alias("volume"),
        F.try_divide(F.sum(price * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        F.count_if(quoted).alias("n_quoted"),
        F.avg(F.when(quoted, 2 * F.abs(price - (F.col("bid") + F.col("ask")) / 2))).alias("effective_spread"),
        F.count_if(quoted & outside).alias("n_outside"),
    )


TRADE_COST_REPORT_SQL = f"""
WITH t AS (
    SELECT id, timestamp, price, quantity, CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid, CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask
    FROM ({TRADE_ASOF_QUOTE_SQL}) q
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price) AND NOT isnan(quantity)
)
SELECT id, (epoch_ms(timestamp))::DATE AS day, count(*) AS n_trades, sum(quantity) AS volume,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
       count(bid + ask) AS n_quoted, avg(2 * abs(price - (bid + ask) / 2)) AS effective_spread,
       count(*) FILTER (WHERE bid + ask IS NOT NULL AND (price < least(bid, ask) OR price > greatest(bid, ask))) AS n_outside
FROM t GROUP BY ALL
"""
