"""Prediction-table jobs: serving queries, blending, upsert and board enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import outcomes as O
from tickspark.operators import predictions as P
from tickspark.plans.defaults import RUN_DATE, SERVED_SYMBOL
from tickspark.plans import market
from tickspark.plans.market import bars_of, ticks
from tickspark.sources import board as B
from tickspark.sources.tables import read_table


def stored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "predictions")


def latest_predictions(spark, base):
    return P.latest_predictions(stored(spark, base)).select(*P.LATEST_COLUMNS)


def fresh_predictions(spark, base, today=RUN_DATE, days=7):
    return P.fresh_predictions(stored(spark, base), today, days)


def high_confidence_signals(spark, base):
    return P.high_confidence_signals(P.latest_predictions(stored(spark, base)))


def prediction_history(spark, base, symbol=SERVED_SYMBOL, n=100):
    return P.prediction_history(stored(spark, base), symbol, n)


def ensemble_forecasts(spark, base):
    return P.ensemble_forecasts(read_table(spark, base, "forecasts"))


def signal_from_forecast(spark, base):
    return P.signal_from_forecast(stored(spark, base))


def published_rows(spark: SparkSession, base: str) -> DataFrame:
    """Prediction rows blended from each (symbol, run date)'s latest forecast run."""
    wide = P.blend(P.latest_runs(read_table(spark, base, "forecasts")),
                   ["symbol", "trading_date", "run_at"])
    priced = wide.join(P.last_price_on_or_before(ticks(spark, base), wide),
                       ["symbol", "trading_date"], "left")
    return P.prediction_rows(priced)


def publish_predictions(spark, base):
    """The prediction table after upserting the blended forecast runs."""
    return P.upsert_predictions(stored(spark, base), published_rows(spark, base))


def forecast_overlay(spark, base):
    return P.forecast_overlay(bars_of(spark, base), read_table(spark, base, "forecasts"))


def board_with_predictions(spark, base, today=RUN_DATE, days=7):
    """Every board row of every page with its symbol's fresh predicted price as display text."""
    rows = B.extract_board_rows(read_table(spark, base, "board_pages"))
    keyed = rows.select("page_id", "row_pos",
                        F.when(F.col("row_id") != "", F.col("row_id")).otherwise(F.col("symbol"))
                        .alias("lookup_key"))
    fresh = P.fresh_predictions(stored(spark, base), today, days).select(
        F.col("symbol").alias("lookup_key"), F.col("price").alias("prediction"))
    return (keyed.join(fresh, "lookup_key", "left")
            .select("page_id", "row_pos", "lookup_key", "prediction",
                    P.display_text("prediction").alias("prediction_text")))


def prediction_track_record(spark, base):
    """Errors and direction of the published predictions against the closes that followed."""
    return O.track_record(stored(spark, base), bars_of(spark, base))


def signal_backtest(spark, base):
    """What following the published BUY and SELL signals would have earned per symbol."""
    return O.signal_backtest(stored(spark, base), bars_of(spark, base))


def forecast_ranges(spark, base):
    """A 95 percent price range around every published forecast and whether it held."""
    return O.forecast_ranges(stored(spark, base), bars_of(spark, base))


def forecast_range_coverage(spark, base):
    """Share of each symbol's outcomes that fell inside their forecast's range."""
    return O.range_coverage(forecast_ranges(spark, base))


# Reference SQL (DuckDB dialect) for the jobs above; tests compare them.


def _nan_null(expr: str) -> str:
    # NaN test through the text form: DuckDB's isnan misses some stored NaN payloads.
    return f"CASE WHEN CAST({expr} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {expr} END"


LATEST_PREDICTIONS_SQL = """
SELECT symbol, trading_date, current_price, predicted_close, ensemble_pred, ensemble_confidence, signal,
       model_version, prediction_time
FROM predictions
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY prediction_time DESC, trading_date DESC) = 1
"""

FRESH_PREDICTIONS_SQL = """
SELECT symbol, trading_date, prediction_time,
       coalesce(nullif(predicted_close, 0), nullif(ensemble_pred, 0)) AS price, signal
FROM predictions WHERE trading_date >= DATE '2025-05-05' - INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC, prediction_time DESC) = 1
"""

HIGH_CONFIDENCE_SIGNALS_SQL = f"""
SELECT symbol, trading_date, signal, ensemble_confidence, predicted_close, current_price
FROM ({LATEST_PREDICTIONS_SQL}) WHERE ensemble_confidence > 0.7 AND signal IN ('BUY', 'SELL')
"""

PREDICTION_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY prediction_time DESC, trading_date DESC) AS INT) AS rank,
       symbol, trading_date, prediction_time, predicted_close, signal
FROM predictions WHERE symbol = upper(trim('mvx')) QUALIFY rank <= 100
"""

_LATEST_RUNS = f"""
SELECT symbol, model, trading_date, run_at, {_nan_null('prediction')} AS prediction,
       {_nan_null('confidence')} AS confidence
FROM (SELECT DISTINCT ON (symbol, model, run_at, trading_date) * FROM forecasts)
QUALIFY run_at = max(run_at) OVER (PARTITION BY symbol, trading_date)
"""

_BLEND = f"""
SELECT symbol, trading_date, run_at,
  max(prediction) FILTER (model = 'lstm') AS lstm_pred, max(prediction) FILTER (model = 'rnn') AS rnn_pred,
  max(prediction) FILTER (model = 'prophet') AS prophet_pred,
  max(confidence) FILTER (model = 'lstm') AS lstm_confidence,
  max(confidence) FILTER (model = 'rnn') AS rnn_confidence,
  max(confidence) FILTER (model = 'prophet') AS prophet_confidence,
  sum(prediction * confidence) FILTER (prediction <> 0 AND confidence <> 0)
    / nullif(sum(confidence) FILTER (prediction <> 0 AND confidence <> 0), 0) AS ensemble_pred,
  nullif(sum(confidence) FILTER (prediction <> 0 AND confidence <> 0), 0) / 3 AS ensemble_confidence
FROM ({_LATEST_RUNS}) GROUP BY symbol, trading_date, run_at
"""

ENSEMBLE_FORECASTS_SQL = _BLEND

SIGNAL_FROM_FORECAST_SQL = """
WITH c AS (SELECT symbol, trading_date, signal AS stored,
                  CASE WHEN predicted_close <> 0 AND current_price <> 0
                       THEN (CAST(predicted_close AS DOUBLE) - CAST(current_price AS DOUBLE))
                            / CAST(current_price AS DOUBLE) * 100 END AS change
           FROM predictions)
SELECT symbol, trading_date, change,
       CASE WHEN change > 1 THEN 'BUY' WHEN change < -1 THEN 'SELL' ELSE 'HOLD' END AS signal,
       coalesce(stored = (CASE WHEN change > 1 THEN 'BUY' WHEN change < -1 THEN 'SELL' ELSE 'HOLD' END), false)
         AS agrees
FROM c
"""

PUBLISH_PREDICTIONS_SQL = f"""
WITH b AS ({_BLEND}),
p AS (SELECT b.*, (SELECT arg_max(t.latest_price, (t.time, t.seq)) FROM ticks t
                   WHERE t.symbol = b.symbol AND t.trading_date <= b.trading_date
                     AND t.latest_price IS NOT NULL) AS cp FROM b),
n AS (SELECT symbol, trading_date, CAST(cp AS DECIMAL(12,4)) AS current_price,
        CAST(lstm_pred AS DECIMAL(12,4)) AS lstm_pred, CAST(rnn_pred AS DECIMAL(12,4)) AS rnn_pred,
        CAST(prophet_pred AS DECIMAL(12,4)) AS prophet_pred,
        CAST(ensemble_pred AS DECIMAL(12,4)) AS ensemble_pred,
        CAST(ensemble_pred AS DECIMAL(12,4)) AS predicted_close,
        CAST(lstm_confidence AS DECIMAL(5,4)) AS lstm_confidence,
        CAST(rnn_confidence AS DECIMAL(5,4)) AS rnn_confidence,
        CAST(prophet_confidence AS DECIMAL(5,4)) AS prophet_confidence,
        CAST(ensemble_confidence AS DECIMAL(5,4)) AS ensemble_confidence,
        CASE WHEN ensemble_pred <> 0 AND cp <> 0 AND (ensemble_pred - cp) / cp * 100 > 1 THEN 'BUY'
             WHEN ensemble_pred <> 0 AND cp <> 0 AND (ensemble_pred - cp) / cp * 100 < -1 THEN 'SELL'
             ELSE 'HOLD' END AS signal,
        run_at AS prediction_time
      FROM p),
o AS (SELECT DISTINCT ON (symbol, trading_date) * FROM predictions)
SELECT n.symbol, n.trading_date, n.current_price, n.lstm_pred, n.rnn_pred, n.prophet_pred, n.ensemble_pred,
       n.predicted_close, n.lstm_confidence, n.rnn_confidence, n.prophet_confidence, n.ensemble_confidence,
       n.signal, CASE WHEN o.symbol IS NULL THEN 'v1.0' ELSE o.model_version END AS model_version,
       n.prediction_time
FROM n LEFT JOIN o USING (symbol, trading_date)
UNION ALL
SELECT o.symbol, o.trading_date, o.current_price, o.lstm_pred, o.rnn_pred, o.prophet_pred, o.ensemble_pred,
       o.predicted_close, o.lstm_confidence, o.rnn_confidence, o.prophet_confidence, o.ensemble_confidence,
       o.signal, o.model_version, o.prediction_time
FROM o ANTI JOIN n USING (symbol, trading_date)
"""

FORECAST_OVERLAY_SQL = f"""
WITH bars AS (SELECT * FROM ({market.DAILY_BARS_SQL}) WHERE close_price IS NOT NULL),
f AS (SELECT symbol, model, arg_max_null({_nan_null('prediction')}, run_at) AS value
      FROM forecasts GROUP BY symbol, model),
last AS (SELECT symbol, max(trading_date) AS d FROM bars GROUP BY symbol),
pts AS (SELECT f.symbol, f.model AS series, CAST(last.d + 1 AS DATE) AS date, f.value
        FROM f JOIN last USING (symbol) WHERE f.value IS NOT NULL)
SELECT symbol, 'close' AS series, trading_date AS date, CAST(close_price AS DOUBLE) AS value
FROM bars WHERE symbol IN (SELECT symbol FROM pts)
UNION ALL SELECT * FROM pts
"""

_WEEKDAY_CLOSES = f"""
SELECT symbol, trading_date, CAST(close_price AS DOUBLE) AS close FROM ({market.DAILY_BARS_SQL})
WHERE close_price IS NOT NULL AND isodow(trading_date) < 6
"""

PREDICTION_TRACK_RECORD_SQL = f"""
WITH c AS ({_WEEKDAY_CLOSES}),
p AS (SELECT DISTINCT ON (symbol, trading_date) * FROM predictions),
o AS (SELECT p.*, CAST(current_price AS DOUBLE) AS now,
             (SELECT arg_min(c.close, c.trading_date) FROM c
              WHERE c.symbol = p.symbol AND c.trading_date > p.trading_date) AS outcome FROM p),
f AS (SELECT symbol, outcome, now, 'lstm' AS forecaster, CAST(nullif(lstm_pred, 0) AS DOUBLE) AS forecast FROM o
      UNION ALL SELECT symbol, outcome, now, 'rnn', CAST(nullif(rnn_pred, 0) AS DOUBLE) FROM o
      UNION ALL SELECT symbol, outcome, now, 'prophet', CAST(nullif(prophet_pred, 0) AS DOUBLE) FROM o
      UNION ALL SELECT symbol, outcome, now, 'ensemble',
                       CAST(coalesce(nullif(predicted_close, 0), nullif(ensemble_pred, 0)) AS DOUBLE) FROM o)
SELECT symbol, forecaster, count(*) AS n, avg(abs(outcome - forecast)) AS MAE,
       CASE WHEN count(*) FILTER (WHERE outcome = 0) = 0
            THEN 100 * avg(abs((outcome - forecast) / outcome)) END AS MAPE,
       100 * avg(CAST((forecast > now) = (outcome > now) AS INT)) AS direction_accuracy,
       avg(abs(outcome - now)) AS naive_MAE
FROM f WHERE outcome IS NOT NULL AND forecast IS NOT NULL GROUP BY ALL
"""

SIGNAL_BACKTEST_SQL = f"""
WITH p AS (SELECT DISTINCT symbol, trading_date, signal FROM predictions),
c AS (SELECT w.* FROM ({_WEEKDAY_CLOSES}) w JOIN (SELECT symbol, min(trading_date) AS d FROM p GROUP BY ALL) s
      ON s.symbol = w.symbol AND w.trading_date >= s.d WHERE close > 0),
acts AS (SELECT p.symbol, min(c.trading_date) AS d, p.trading_date AS said, any_value(p.signal) AS signal
         FROM p JOIN c ON c.symbol = p.symbol AND c.trading_date >= p.trading_date
         WHERE p.signal IN ('BUY', 'SELL') GROUP BY p.symbol, p.trading_date),
a AS (SELECT symbol, d, arg_max(signal, said) AS signal FROM acts GROUP BY ALL),
t AS (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY d) AS prev FROM a),
e AS (SELECT t.*, c.close, lead(c.close) OVER (PARTITION BY t.symbol ORDER BY d) AS next_close
      FROM t JOIN c ON c.symbol = t.symbol AND c.trading_date = t.d WHERE signal IS DISTINCT FROM prev),
l AS (SELECT symbol, min(trading_date) AS first_date, max(trading_date) AS last_date,
             arg_min(close, trading_date) AS f, arg_max(close, trading_date) AS l FROM c GROUP BY ALL),
h AS (SELECT e.symbol, e.close AS bought, coalesce(next_close, l.l) AS sold
      FROM e JOIN l USING (symbol) WHERE signal = 'BUY')
SELECT symbol, first_date, last_date, count(bought) AS trades, count(*) FILTER (WHERE sold > bought) AS winning_trades,
       coalesce(product(sold / bought), 1) - 1 AS strategy_return, any_value(l.l / l.f) - 1 AS buy_hold_return
FROM l LEFT JOIN h USING (symbol) GROUP BY ALL
"""

FORECAST_RANGES_SQL = f"""
WITH c AS ({_WEEKDAY_CLOSES}),
p AS (SELECT DISTINCT ON (symbol, trading_date) symbol, trading_date,
             CAST(coalesce(nullif(predicted_close, 0), nullif(ensemble_pred, 0)) AS DOUBLE) AS forecast
      FROM predictions),
d AS (SELECT p.*, (SELECT min(c.trading_date) FROM c WHERE c.symbol = p.symbol AND c.trading_date > p.trading_date) AS od
      FROM p WHERE forecast IS NOT NULL),
o AS (SELECT d.*, c.close AS outcome, abs(c.close - forecast) / abs(forecast) AS miss
      FROM d LEFT JOIN c ON c.symbol = d.symbol AND c.trading_date = d.od),
k AS (SELECT o.*, (SELECT list_sort(list(e.miss)) FROM o e WHERE e.symbol = o.symbol AND e.od <= o.trading_date) AS misses
      FROM o),
m AS (SELECT *, coalesce(len(misses), 0) AS known, (19 * (coalesce(len(misses), 0) + 1) + 19) // 20 AS rank FROM k),
n AS (SELECT *, CASE WHEN rank <= known THEN misses[rank] END AS margin FROM m)
SELECT symbol, trading_date, forecast, known, margin, forecast - margin * abs(forecast) AS low,
       forecast + margin * abs(forecast) AS high, outcome, miss <= margin AS inside
FROM n
"""

FORECAST_RANGE_COVERAGE_SQL = f"""
SELECT symbol, count(*) AS forecasts, count(inside) AS tested, avg(CAST(inside AS INT)) AS share_inside
FROM ({FORECAST_RANGES_SQL}) GROUP BY symbol
"""
