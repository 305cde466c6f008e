"""Cleaning, profiling and training-data jobs over the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import cleaning as C
from tickspark.operators import profile as P
from tickspark.operators import windows as W
from tickspark.plans import market
from tickspark.plans.market import bars_of, ticks
from tickspark.sources.tables import read_table


def changes_of(spark: SparkSession, base: str) -> DataFrame:
    return C.drop_unchanged(ticks(spark, base))


def close_series_of(spark: SparkSession, base: str) -> DataFrame:
    return W.close_series(bars_of(spark, base))


def drop_unchanged(spark, base):
    """Each symbol's first priced tick and every tick whose price changed."""
    return changes_of(spark, base)


def drop_unchanged_report(spark, base):
    """Rows in, rows out, rows removed and percentage removed by the change reduction."""
    return C.reduction_report(ticks(spark, base), changes_of(spark, base))


def daily_last_price(spark, base):
    """Last price change per symbol and UTC date."""
    return C.daily_last_price(changes_of(spark, base))


def latest_session_change(spark, base):
    """First and last price and % change over each symbol's latest session."""
    return C.latest_session_change(changes_of(spark, base))


def dataset_profile(spark, base):
    return P.dataset_profile(ticks(spark, base))


def symbol_coverage(spark, base):
    return P.symbol_coverage(ticks(spark, base))


def coverage_tiers(spark, base, bounds=(5000, 10000)):
    return P.coverage_tiers(P.symbol_coverage(ticks(spark, base)), bounds)


def top_by_coverage(spark, base):
    return P.top_by_coverage(P.symbol_coverage(ticks(spark, base)))


def collection_quality(spark, base):
    return P.collection_quality(read_table(spark, base, "capture_log"),
                                read_table(spark, base, "board_pages"))


def collection_outages(spark, base):
    """Every unbroken run of unsuccessful captures, with its length and causes."""
    return P.collection_outages(read_table(spark, base, "capture_log"))


def collection_uptime(spark, base):
    """Share of the logged time in which collection worked."""
    return P.collection_uptime(read_table(spark, base, "capture_log"))


def derive_changes(spark, base):
    return C.derive_changes(ticks(spark, base))


def fill_missing(spark, base):
    return C.fill_missing(ticks(spark, base))


def flag_anomalies(spark, base):
    return C.flag_anomalies(ticks(spark, base))


def flag_anomalies_summary(spark, base):
    """Per symbol and day, how many ticks failed each anomaly check (feed quality over time)."""
    return C.anomaly_summary(C.flag_anomalies(ticks(spark, base)))


def dedupe_ticks(spark, base):
    return C.dedupe_ticks(ticks(spark, base))


def validate_ticks(spark, base):
    return C.validate_ticks(ticks(spark, base))


def validate_predictions(spark, base):
    return C.validate_predictions(read_table(spark, base, "predictions"))


def sliding_sequences(spark, base, lookback=W.DAILY_LOOKBACK):
    """Daily close windows: previous ``lookback`` closes and the current close."""
    return W.sliding_sequences(close_series_of(spark, base), lookback)


def intraday_windows(spark: SparkSession, base: str, lookback=W.INTRADAY_LOOKBACK) -> DataFrame:
    return W.intraday_sequences(changes_of(spark, base), lookback)


def intraday_sequences(spark, base, lookback=W.INTRADAY_LOOKBACK):
    """Intraday windows over price changes: previous ``lookback`` prices and the current one."""
    return intraday_windows(spark, base, lookback).drop("pos")


def last_sequence(spark, base, lookback=W.DAILY_LOOKBACK):
    return W.last_sequence(close_series_of(spark, base), lookback)


def ratio_split(spark, base, test_size=0.2):
    seqs = W.sliding_sequences(close_series_of(spark, base))
    return W.ratio_split(seqs, test_size).select("symbol", "pos", "split")


def split_windows(spark: SparkSession, base: str) -> DataFrame:
    """Intraday windows with their symbol's date cutoff and split."""
    changes = changes_of(spark, base)
    return W.date_split(W.intraday_sequences(changes), W.date_cutoffs(changes))


def date_split(spark, base):
    return split_windows(spark, base).select("seq", "symbol", "cutoff", "split")


def minmax_scale(spark, base):
    return W.minmax_scale(close_series_of(spark, base)).select(
        "symbol", "trading_date", "close", "scaled", "lo", "hi")


def minmax_by_position(spark, base):
    return W.minmax_by_position(split_windows(spark, base)).select("seq", "symbol", "xs", "ys")


def split_summary(spark, base):
    changes = changes_of(spark, base)
    split = W.date_split(W.intraday_sequences(changes), W.date_cutoffs(changes))
    return W.split_summary(split, C.daily_last_price(changes), changes)



# Reference SQL (DuckDB dialect, UTC session) for the jobs above; tests compare them.

_LOCAL = "CAST(time AT TIME ZONE 'Africa/Nairobi' AS DATE)"

DROP_UNCHANGED_SQL = f"""
SELECT seq, symbol, time, price, trading_date FROM (
  SELECT seq, symbol, time, latest_price AS price, {_LOCAL} AS trading_date,
         lag(latest_price) OVER (PARTITION BY symbol ORDER BY time, seq) AS prev
  FROM ticks WHERE latest_price IS NOT NULL)
WHERE prev IS NULL OR price <> prev
"""

DAILY_LAST_PRICE_SQL = f"""
SELECT symbol, CAST(time AS DATE) AS date, arg_max_null(price, (time, seq)) AS price, max(time) AS time
FROM ({DROP_UNCHANGED_SQL}) GROUP BY ALL
"""

LATEST_SESSION_CHANGE_SQL = f"""
WITH c AS ({DROP_UNCHANGED_SQL}),
d AS (SELECT symbol, trading_date, arg_min(price, (time, seq)) AS first_price,
             arg_max(price, (time, seq)) AS last_price FROM c GROUP BY ALL)
SELECT symbol, trading_date, first_price, last_price,
       CASE WHEN first_price <> 0
            THEN (CAST(last_price AS DOUBLE) - CAST(first_price AS DOUBLE)) / CAST(first_price AS DOUBLE) * 100
       END AS change_pct
FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) = 1
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT trading_date) AS days,
       min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (latest_price IS NULL) AS missing_prices,
       count(*) / (count(DISTINCT symbol) * count(DISTINCT trading_date)) AS rows_per_symbol_day
FROM ticks
"""

SYMBOL_COVERAGE_SQL = """
SELECT symbol, count(*) AS snapshots, count(DISTINCT trading_date) AS days,
       count(*) / count(DISTINCT trading_date) AS per_day, min(time) AS first_time,
       max(time) AS last_time, min(latest_price) AS min_price, max(latest_price) AS max_price
FROM ticks GROUP BY symbol
"""

COVERAGE_TIERS_SQL = f"""
SELECT count(*) FILTER (snapshots < 5000) AS under,
       count(*) FILTER (snapshots >= 5000 AND snapshots < 10000) AS middle,
       count(*) FILTER (snapshots >= 10000) AS over
FROM ({SYMBOL_COVERAGE_SQL})
"""

TOP_BY_COVERAGE_SQL = f"""
WITH c AS ({SYMBOL_COVERAGE_SQL})
SELECT 'snapshots' AS measure, CAST(row_number() OVER (ORDER BY snapshots DESC, symbol) AS INT) AS rank,
       symbol, snapshots AS value FROM c QUALIFY rank <= 20
UNION ALL
SELECT 'days', CAST(row_number() OVER (ORDER BY days DESC, symbol) AS INT) AS rank, symbol, days
FROM c QUALIFY rank <= 10
"""

COLLECTION_QUALITY_SQL = """
WITH p AS (
  SELECT page_id, html = lag(html) OVER (ORDER BY captured_at, page_id) AS rep FROM board_pages),
l AS (SELECT c.*, coalesce(p.rep, false) AS rep,
             CAST(epoch_us(finished_at) - epoch_us(started_at) AS DOUBLE) / 1000000 AS lat
      FROM capture_log c LEFT JOIN p USING (page_id))
SELECT count(*) AS attempts, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (status = 'ok' AND rep) AS duplicates,
       count(*) FILTER (status = 'ok') / count(*) AS success_rate,
       count(*) FILTER (status = 'failed') / count(*) AS failure_rate,
       count(*) FILTER (status = 'rejected') / count(*) AS rejection_rate,
       count(*) FILTER (status = 'ok' AND rep) / count(*) FILTER (status = 'ok') AS duplicate_rate,
       avg(lat) AS latency_mean, quantile_cont(lat, 0.5) AS latency_p50,
       quantile_cont(lat, 0.95) AS latency_p95, quantile_cont(lat, 0.99) AS latency_p99
FROM l
"""

DERIVE_CHANGES_SQL = """
SELECT seq, CAST(latest_price - prev_close AS DECIMAL(12,4)) AS change_abs,
       CASE WHEN prev_close <> 0 THEN CAST(latest_price - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100 END
         AS change_pct,
       CASE WHEN latest_price > prev_close THEN 'UP' WHEN latest_price < prev_close THEN 'DOWN'
            WHEN latest_price = prev_close THEN 'NEUTRAL' END AS direction
FROM ticks
"""

FILL_MISSING_SQL = """
SELECT seq, symbol,
       last_value(latest_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY time, seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       coalesce(volume, 0) AS volume,
       latest_price IS NULL AND price IS NOT NULL AS filled
FROM ticks
"""

DEDUPE_TICKS_SQL = """
SELECT time, symbol, name, latest_price, prev_close, change_abs, change_pct, change_direction, high,
       low, avg_price, volume, trade_time, min(seq) AS seq, trading_date
FROM ticks GROUP BY ALL
"""

VALIDATE_TICKS_SQL = """
SELECT seq, list_filter([
    CASE WHEN time IS NULL THEN 'time_null' END,
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN length(symbol) > 20 THEN 'symbol_too_long' END,
    CASE WHEN length(change_direction) > 10 THEN 'direction_too_long' END,
    CASE WHEN length(trade_time) > 10 THEN 'trade_time_too_long' END,
    CASE WHEN greatest(abs(latest_price), abs(prev_close), abs(change_abs), abs(high), abs(low),
                       abs(avg_price)) >= 100000000 THEN 'price_out_of_range' END,
    CASE WHEN abs(change_pct) >= 1000000 THEN 'pct_out_of_range' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS reasons,
    len(reasons) = 0 AS valid
FROM ticks
"""

VALIDATE_PREDICTIONS_SQL = """
SELECT symbol, trading_date, prediction_time, list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_too_long' END,
    CASE WHEN trading_date IS NULL THEN 'date_null' END,
    CASE WHEN signal IS NOT NULL AND signal NOT IN ('BUY', 'SELL', 'HOLD') THEN 'bad_signal' END,
    CASE WHEN least(lstm_confidence, rnn_confidence, prophet_confidence, ensemble_confidence) < 0
           OR greatest(lstm_confidence, rnn_confidence, prophet_confidence, ensemble_confidence) > 1
         THEN 'confidence_out_of_range' END,
    CASE WHEN count(*) OVER (PARTITION BY symbol, trading_date) > 1 THEN 'duplicate_key' END],
    lambda x: x IS NOT NULL) AS reasons, len(reasons) = 0 AS valid
FROM predictions
"""

_SERIES = f"""
SELECT symbol, trading_date, CAST(close_price AS DOUBLE) AS close,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY trading_date) - 1 AS INT) AS pos
FROM ({market.DAILY_BARS_SQL}) WHERE close_price IS NOT NULL
"""

SLIDING_SEQUENCES_SQL = f"""
SELECT symbol, pos, trading_date, x, y FROM (
  SELECT symbol, pos, trading_date, close AS y,
         list(close) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
  FROM ({_SERIES}))
WHERE len(x) = 30
"""

INTRADAY_SEQUENCES_SQL = f"""
SELECT seq, symbol, time, trading_date, x, y FROM (
  SELECT seq, symbol, time, trading_date, CAST(price AS DOUBLE) AS y,
         list(CAST(price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY time, seq
                                           ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x
  FROM ({DROP_UNCHANGED_SQL}))
WHERE len(x) = 50
"""

LAST_SEQUENCE_SQL = f"""
SELECT symbol, max(trading_date) AS last_date, list(close ORDER BY trading_date) AS x
FROM ({_SERIES}) s
WHERE pos >= (SELECT count(*) FROM ({_SERIES}) t WHERE t.symbol = s.symbol) - 30
GROUP BY symbol HAVING count(*) = 30
"""

RATIO_SPLIT_SQL = f"""
SELECT symbol, pos,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY pos) - 1
                 < floor(count(*) OVER (PARTITION BY symbol) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ({SLIDING_SEQUENCES_SQL})
"""

_CUTOFFS = f"""
SELECT symbol, trading_date AS cutoff FROM (
  SELECT symbol, trading_date, row_number() OVER (PARTITION BY symbol ORDER BY trading_date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM (SELECT DISTINCT symbol, trading_date FROM ({DROP_UNCHANGED_SQL})))
WHERE i = CASE WHEN n > 60 THEN 60 ELSE floor(n * 0.8) END
"""

DATE_SPLIT_SQL = f"""
SELECT seq, symbol, cutoff, CASE WHEN trading_date < cutoff THEN 'train' ELSE 'test' END AS split
FROM ({INTRADAY_SEQUENCES_SQL}) JOIN ({_CUTOFFS}) USING (symbol)
"""

MINMAX_SCALE_SQL = f"""
SELECT symbol, trading_date, close,
       (close - min(close) OVER w) / CASE WHEN max(close) OVER w = min(close) OVER w THEN 1
                                          ELSE max(close) OVER w - min(close) OVER w END AS scaled,
       min(close) OVER w AS lo, max(close) OVER w AS hi
FROM ({_SERIES}) WINDOW w AS (PARTITION BY symbol)
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS (SELECT i.symbol, i.trading_date, c.cutoff FROM ({INTRADAY_SEQUENCES_SQL}) i
           JOIN ({_CUTOFFS}) c USING (symbol)),
w AS (SELECT symbol, any_value(cutoff) AS cutoff, count(*) FILTER (trading_date < cutoff) AS seq_train,
             count(*) FILTER (trading_date >= cutoff) AS seq_test FROM s GROUP BY symbol),
d AS (SELECT symbol, count(*) FILTER (date < cutoff) AS daily_train,
             count(*) FILTER (date >= cutoff) AS daily_test, count(*) AS closes
      FROM ({DAILY_LAST_PRICE_SQL}) JOIN w USING (symbol) GROUP BY symbol),
n AS (SELECT symbol, count(*) AS changes FROM ({DROP_UNCHANGED_SQL}) GROUP BY symbol)
SELECT symbol, cutoff, seq_train, seq_test, coalesce(daily_train, 0) AS daily_train,
       coalesce(daily_test, 0) AS daily_test, changes / closes AS per_close
FROM w LEFT JOIN d USING (symbol) LEFT JOIN n USING (symbol)
"""

COLLECTION_OUTAGES_SQL = """
WITH a AS (SELECT *, count(*) FILTER (WHERE status = 'ok') OVER (ORDER BY started_at, cycle_id) AS g
           FROM capture_log),
r AS (SELECT g, arg_min(cycle_id, (started_at, cycle_id)) AS first_cycle_id, min(started_at) AS outage_start,
             count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed,
             count(*) FILTER (WHERE status = 'rejected') AS rejected,
             coalesce(list_sort(list(DISTINCT error) FILTER (WHERE error IS NOT NULL)), []) AS errors
      FROM a WHERE status <> 'ok' GROUP BY g)
SELECT first_cycle_id, outage_start, e.started_at AS outage_end,
       (epoch_us(e.started_at) - epoch_us(outage_start)) / 1e6 AS seconds, attempts, failed, rejected, errors
FROM r LEFT JOIN (SELECT g, started_at FROM a WHERE status = 'ok') e ON e.g = r.g + 1
"""

COLLECTION_UPTIME_SQL = f"""
WITH s AS (SELECT min(started_at) AS first_attempt, max(started_at) AS last_attempt FROM capture_log),
o AS (SELECT count(*) AS outages,
             coalesce(sum(epoch_us(coalesce(outage_end, last_attempt)) - epoch_us(outage_start)) / 1e6, 0)
               AS seconds_down
      FROM ({COLLECTION_OUTAGES_SQL}), s)
SELECT first_attempt, last_attempt, outages, seconds_down,
       1 - seconds_down / ((epoch_us(last_attempt) - epoch_us(first_attempt)) / 1e6) AS uptime
FROM s, o
"""
