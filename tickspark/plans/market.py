"""Market-data jobs: bars, serving queries and per-symbol facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import bars as B
from tickspark.operators import candles as K
from tickspark.operators import market as M
from tickspark.operators import spillovers as S
from tickspark.plans.defaults import AS_OF, DAYS_BACK, SERVED_SYMBOL
from tickspark.sources.tables import read_table


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticks")


def bars_of(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    return B.daily_bars(ticks(spark, base), as_of, days_back)


def daily_bars(spark, base, as_of=AS_OF, days_back=DAYS_BACK):
    """Daily close, high, low, volume and tick count per symbol and local date."""
    return bars_of(spark, base, as_of, days_back)


def eligible_symbols(spark, base, min_days=45):
    """Symbols with at least ``min_days`` daily bars."""
    return B.eligible_symbols(bars_of(spark, base), min_days)


def top_by_last_volume(spark, base, n=10):
    """Top ``n`` symbols by their latest daily volume."""
    return B.top_by_last_volume(bars_of(spark, base), n)


def current_price(spark, base):
    """Each symbol's last daily close and its date."""
    return B.current_price(bars_of(spark, base))


def next_trading_day(spark, base):
    """Each symbol's last close date and the weekday a next-day forecast targets."""
    return B.next_trading_day(bars_of(spark, base))


def daily_averages(spark, base, as_of=AS_OF, days=30):
    """Average price and volume per symbol and local day over the last ``days``."""
    return B.daily_averages(ticks(spark, base), as_of, days)


def missing_trading_days(spark, base):
    """Weekdays without a bar inside each symbol's history, holidays excluded."""
    return B.missing_trading_days(bars_of(spark, base), read_table(spark, base, "holidays"))


def latest_quotes(spark, base):
    """Newest stored tick per symbol."""
    return M.latest_quotes(ticks(spark, base))


def symbol_quote(spark, base, symbol=SERVED_SYMBOL + " "):
    """Newest tick of one requested symbol."""
    q = M.symbol_quote(ticks(spark, base), symbol)
    return q.select("symbol", "time", "name", "latest_price", "change_pct", "change_direction",
                    "volume", "seq")


def symbol_history(spark, base, symbol=SERVED_SYMBOL, as_of=AS_OF, days=7):
    """One symbol's ticks over the last ``days`` before ``as_of``, oldest first."""
    h = M.symbol_history(ticks(spark, base), symbol, as_of, days)
    return h.select("ord", "time", "symbol", "latest_price", "high", "low", "volume", "seq")


def market_summary(spark, base):
    """Breadth over every symbol's newest quote."""
    return M.market_summary(M.latest_quotes(ticks(spark, base)))


def top_gainers(spark, base, n=5):
    return M.top_gainers(M.latest_quotes(ticks(spark, base)), n)


def top_losers(spark, base, n=5):
    return M.top_losers(M.latest_quotes(ticks(spark, base)), n)


def most_active(spark, base, n=5):
    return M.most_active(M.latest_quotes(ticks(spark, base)), n)


def market_overview_json(spark, base, as_of=AS_OF, n=5):
    """The served market snapshot as one JSON envelope."""
    return M.market_overview_json(M.latest_quotes(ticks(spark, base)), as_of, n)


def latest_quotes_json(spark, base):
    """The latest quote of every symbol, each as a JSON record."""
    return M.json_records(M.latest_quotes(ticks(spark, base)))


def market_session_labels(spark, base):
    """Every tick's local date and market status."""
    return M.market_session_labels(ticks(spark, base))


def price_candles(spark, base):
    """Five-minute price candles of all stored ticks, with the volume traded in each."""
    return K.candles(K.candle_parts(ticks(spark, base)))


def price_spillovers(spark, base):
    """Correlation of every two shares' daily returns, on the same day and one trading day apart."""
    return S.price_spillovers(S.daily_returns(bars_of(spark, base), read_table(spark, base, "holidays")))


# Reference SQL (DuckDB dialect, UTC session) stating what the jobs above return
# over tables registered under their names.  Tests compare each job with it.

_LOCAL = "CAST(time AT TIME ZONE 'Africa/Nairobi' AS DATE)"

DAILY_BARS_SQL = f"""
SELECT symbol, {_LOCAL} AS trading_date,
       arg_max_null(latest_price, (time, seq)) AS close_price,
       max(high) AS daily_high, min(low) AS daily_low,
       CAST(sum(volume) AS BIGINT) AS daily_volume, count(*) AS ticks
FROM ticks
WHERE time >= TIMESTAMPTZ '2025-05-05 00:00:00+00' - INTERVAL 120 DAY
GROUP BY ALL
"""

ELIGIBLE_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS days FROM ({DAILY_BARS_SQL}) GROUP BY symbol HAVING count(*) >= 45
"""

TOP_BY_LAST_VOLUME_SQL = f"""
WITH last AS (
  SELECT symbol, arg_max(daily_volume, trading_date) AS last_volume, max(trading_date) AS last_date
  FROM ({DAILY_BARS_SQL}) WHERE daily_volume IS NOT NULL GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY last_volume DESC, symbol) AS INT) AS rank,
       symbol, last_volume, last_date
FROM last QUALIFY rank <= 10
"""

CURRENT_PRICE_SQL = f"""
SELECT symbol, max(trading_date) AS trading_date, arg_max(close_price, trading_date) AS price
FROM ({DAILY_BARS_SQL}) WHERE close_price IS NOT NULL GROUP BY symbol
"""

NEXT_TRADING_DAY_SQL = f"""
SELECT symbol, last_date,
       CAST(last_date + CASE isodow(last_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE)
         AS target_date
FROM (SELECT symbol, max(trading_date) AS last_date FROM ({DAILY_BARS_SQL})
      WHERE close_price IS NOT NULL GROUP BY symbol)
"""

DAILY_AVERAGES_SQL = f"""
SELECT symbol, {_LOCAL} AS trading_date, avg(CAST(latest_price AS DOUBLE)) AS avg_price,
       avg(CAST(volume AS DOUBLE)) AS avg_volume, count(*) AS ticks
FROM ticks
WHERE time >= TIMESTAMPTZ '2025-05-05 00:00:00+00' - INTERVAL 30 DAY
  AND time < TIMESTAMPTZ '2025-05-05 00:00:00+00'
GROUP BY ALL
"""

MISSING_TRADING_DAYS_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
span AS (SELECT symbol, min(trading_date) AS f, max(trading_date) AS l FROM bars GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS trading_date
         FROM span)
SELECT symbol, trading_date FROM days
WHERE isodow(trading_date) <= 5
  AND trading_date NOT IN (SELECT holiday_date FROM holidays)
  AND (symbol, trading_date) NOT IN (SELECT (symbol, trading_date) FROM bars)
"""

LATEST_QUOTES_SQL = """
SELECT symbol, time, name, latest_price, prev_close, change_abs, change_pct, change_direction,
       high, low, avg_price, volume, trade_time, seq, trading_date
FROM ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) = 1
"""

SYMBOL_QUOTE_SQL = """
SELECT symbol, time, name, latest_price, change_pct, change_direction, volume, seq
FROM ticks WHERE symbol = upper(trim('mvx '))
ORDER BY time DESC, seq DESC LIMIT 1
"""

SYMBOL_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY time, seq) AS ord, time, symbol, latest_price, high, low,
       volume, seq
FROM ticks
WHERE symbol = upper(trim('mvx')) AND time >= TIMESTAMPTZ '2025-05-05 00:00:00+00' - INTERVAL 7 DAY
"""

MARKET_SUMMARY_SQL = f"""
SELECT count(*) AS symbols, count(*) FILTER (change_direction = 'UP') AS gainers,
       count(*) FILTER (change_direction = 'DOWN') AS losers,
       count(*) FILTER (change_direction = 'NEUTRAL') AS unchanged,
       CAST(sum(volume) AS BIGINT) AS total_volume, avg(CAST(change_pct AS DOUBLE)) AS avg_change_pct
FROM ({LATEST_QUOTES_SQL})
"""


def _movers_sql(order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, symbol) AS INT) AS rank, symbol, name,
       latest_price AS price, change_pct, volume
FROM ({LATEST_QUOTES_SQL}) QUALIFY rank <= 5
"""


TOP_GAINERS_SQL = _movers_sql("change_pct DESC NULLS LAST")
TOP_LOSERS_SQL = _movers_sql("change_pct ASC NULLS LAST")
MOST_ACTIVE_SQL = _movers_sql("volume DESC NULLS LAST")

MARKET_SESSION_LABELS_SQL = """
SELECT seq, CAST(time AT TIME ZONE 'Africa/Nairobi' AS DATE) AS local_date,
  CASE WHEN isodow(time AT TIME ZONE 'Africa/Nairobi') > 5 THEN 'closed'
       WHEN hour(time AT TIME ZONE 'Africa/Nairobi') * 60 + minute(time AT TIME ZONE 'Africa/Nairobi')
            BETWEEN 540 AND 569 THEN 'pre-open'
       WHEN hour(time AT TIME ZONE 'Africa/Nairobi') * 60 + minute(time AT TIME ZONE 'Africa/Nairobi')
            BETWEEN 570 AND 900 THEN 'open'
       ELSE 'closed' END AS status
FROM ticks
"""

PRICE_CANDLES_SQL = f"""
WITH t AS (SELECT *, {_LOCAL} AS day, time_bucket(INTERVAL 5 MINUTE, time) AS interval_start FROM ticks),
c AS (SELECT symbol, day, interval_start,
             arg_min(latest_price, (time, seq)) FILTER (latest_price IS NOT NULL) AS open,
             max(latest_price) AS high, min(latest_price) AS low,
             arg_max(latest_price, (time, seq)) FILTER (latest_price IS NOT NULL) AS close, max(volume) AS v
      FROM t GROUP BY ALL),
w AS (SELECT *, greatest(0, max(v) OVER (PARTITION BY symbol, day ORDER BY interval_start)) AS upto,
             greatest(0, max(v) OVER (PARTITION BY symbol, day ORDER BY interval_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS before
      FROM c)
SELECT symbol, interval_start, open, high, low, close, upto - before AS volume FROM w WHERE open IS NOT NULL
"""

PRICE_SPILLOVERS_SQL = f"""
WITH c AS (SELECT symbol, trading_date, CAST(close_price AS DOUBLE) AS close FROM ({DAILY_BARS_SQL})
           WHERE close_price > 0 AND isodow(trading_date) < 6
             AND trading_date NOT IN (SELECT holiday_date FROM holidays)),
d AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date) AS day FROM (SELECT DISTINCT trading_date FROM c)),
n AS (SELECT symbol, day, close FROM c JOIN d USING (trading_date)),
r AS (SELECT b.symbol, b.day, b.close / a.close - 1 AS ret FROM n a JOIN n b ON a.symbol = b.symbol AND b.day = a.day + 1),
s AS (SELECT a.symbol AS leader, b.symbol AS follower, count(*) AS same_days,
             CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS same_day_corr
      FROM r a JOIN r b ON a.day = b.day AND a.symbol <> b.symbol GROUP BY ALL HAVING count(*) >= 2),
l AS (SELECT a.symbol AS leader, b.symbol AS follower, count(*) AS next_days,
             CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS next_day_corr
      FROM r a JOIN r b ON b.day = a.day + 1 AND a.symbol <> b.symbol GROUP BY ALL)
SELECT leader, follower, same_days, same_day_corr, coalesce(next_days, 0) AS next_days, next_day_corr
FROM s LEFT JOIN l USING (leader, follower)
"""
