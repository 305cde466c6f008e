"""Evaluation jobs over stored held-out forecasts (``holdout_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import evaluate as E
from tickspark.plans.series import split_summary
from tickspark.sources.tables import read_table


def scored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "holdout_scores")


def eod_of(spark, base):
    return E.eod_predictions(scored(spark, base))


def metrics_of(spark, base):
    return E.regression_metrics(scored(spark, base))


def eod_predictions(spark, base):
    return eod_of(spark, base)


def forecast_errors(spark, base):
    return E.forecast_errors(scored(spark, base))


def regression_metrics(spark, base):
    return metrics_of(spark, base)


def model_confidence(spark, base):
    return E.confidences(metrics_of(spark, base))


def directional_accuracy(spark, base):
    return E.directional_accuracy(eod_of(spark, base))


def eod_comparison(spark, base):
    return E.eod_comparison(eod_of(spark, base))


def error_histogram(spark, base, bins=15):
    return E.error_histogram(eod_of(spark, base), bins)


def error_extremes(spark, base):
    return E.error_extremes(eod_of(spark, base))


def head_to_head(spark, base):
    return E.head_to_head(eod_of(spark, base))


def metrics_table(spark, base):
    sizes = split_summary(spark, base).select("symbol", "seq_train", "daily_train")
    return E.metrics_table(eod_of(spark, base), sizes)


def study_forecasts(spark, base):
    return E.study_forecasts(eod_of(spark, base))


def model_results_report(spark, base):
    return E.model_results(metrics_of(spark, base), read_table(spark, base, "forecasts"))


def best_model(spark, base):
    return E.best_model(metrics_of(spark, base))


def model_ranking(spark, base):
    return E.model_ranking(metrics_of(spark, base))


def model_summary(spark, base):
    return E.model_summary(metrics_of(spark, base))


def rmse_pivot(spark, base):
    return E.rmse_pivot(metrics_of(spark, base))


def metric_box_stats(spark, base):
    return E.metric_box_stats(metrics_of(spark, base))


def top_by_mean_r2(spark, base, n=3):
    return E.top_by_mean_r2(metrics_of(spark, base), n)


# Reference SQL (DuckDB dialect) for the jobs above; tests compare them.

def _nan_null(expr: str) -> str:
    # NaN test through the text form: DuckDB's isnan misses some stored NaN payloads.
    return f"CASE WHEN CAST({expr} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {expr} END"


EOD_PREDICTIONS_SQL = f"""
SELECT symbol, model, trading_date, max(time) AS time,
       arg_max_null(actual, (time, seq)) AS eod_actual,
       arg_max_null({_nan_null('predicted')}, (time, seq)) AS eod_predicted
FROM holdout_scores GROUP BY ALL
"""

FORECAST_ERRORS_SQL = f"""
WITH s AS (SELECT seq, symbol, model, actual,
                  {_nan_null('predicted')} AS p FROM holdout_scores)
SELECT seq, symbol, model, actual - p AS error, abs(actual - p) AS abs_error,
       CASE WHEN actual <> 0 THEN (actual - p) / actual * 100 END AS pct_error,
       p - abs(actual - p) AS band_low, p + abs(actual - p) AS band_high
FROM s
"""


def _metrics_sql(source: str) -> str:
    return f"""
SELECT symbol, model, count(*) AS n, sum((actual - predicted) ^ 2) / count(*) AS MSE,
       sqrt(sum((actual - predicted) ^ 2) / count(*)) AS RMSE, avg(abs(actual - predicted)) AS MAE,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS R2,
       CASE WHEN count(*) FILTER (actual = 0) = 0
            THEN 100 * avg(abs((actual - predicted) / actual)) END AS MAPE
FROM ({source})
WHERE {_nan_null('actual')} IS NOT NULL AND {_nan_null('predicted')} IS NOT NULL
GROUP BY symbol, model
"""


REGRESSION_METRICS_SQL = _metrics_sql("SELECT * FROM holdout_scores")

_EOD_SCORED = f"SELECT symbol, model, trading_date, eod_actual AS actual, eod_predicted AS predicted FROM ({EOD_PREDICTIONS_SQL})"

MODEL_CONFIDENCE_SQL = f"""
SELECT symbol, model, CASE WHEN R2 IS NULL OR isnan(R2) THEN 0.0 ELSE greatest(0.0, least(1.0, R2)) END
  AS confidence
FROM ({REGRESSION_METRICS_SQL})
"""

DIRECTIONAL_ACCURACY_SQL = f"""
WITH e AS (SELECT * FROM ({EOD_PREDICTIONS_SQL}) WHERE eod_predicted IS NOT NULL),
s AS (SELECT symbol, model, eod_actual, eod_predicted,
             lag(eod_actual) OVER w AS pa, lag(eod_predicted) OVER w AS pp
      FROM e WINDOW w AS (PARTITION BY symbol, model ORDER BY trading_date))
SELECT symbol, model,
       coalesce(avg(CASE WHEN pa IS NOT NULL THEN
                 CAST((eod_actual > pa) = (eod_predicted > pp) AS DOUBLE) END) * 100, 0.0) AS accuracy
FROM s GROUP BY symbol, model
"""

EOD_COMPARISON_SQL = f"""
WITH e AS ({EOD_PREDICTIONS_SQL}),
j AS (SELECT l.symbol, l.trading_date, l.eod_actual AS actual, l.eod_predicted AS lstm_pred,
             p.eod_predicted AS prophet_pred
      FROM e l JOIN e p ON l.symbol = p.symbol AND l.trading_date = p.trading_date
      WHERE l.model = 'lstm' AND p.model = 'prophet')
SELECT symbol, trading_date, actual, lstm_pred, prophet_pred, actual - lstm_pred AS lstm_error,
       actual - prophet_pred AS prophet_error,
       CASE WHEN actual <> 0 THEN (actual - lstm_pred) / actual * 100 END AS lstm_pct_error,
       CASE WHEN actual <> 0 THEN (actual - prophet_pred) / actual * 100 END AS prophet_pct_error
FROM j
"""

ERROR_HISTOGRAM_SQL = f"""
WITH e AS (SELECT model, eod_actual - eod_predicted AS e FROM ({EOD_PREDICTIONS_SQL})
           WHERE eod_actual - eod_predicted IS NOT NULL),
r AS (SELECT model, CASE WHEN min(e) = max(e) THEN min(e) - 0.5 ELSE min(e) END AS lo,
             CASE WHEN min(e) = max(e) THEN max(e) + 0.5 ELSE max(e) END AS hi FROM e GROUP BY model),
b AS (SELECT e.model, CAST(least(floor((e - lo) / ((hi - lo) / 15)) + 1, 15) AS INT) AS bin, count(*) AS c
      FROM e JOIN r USING (model) GROUP BY ALL),
g AS (SELECT model, lo, (hi - lo) / 15 AS w, CAST(unnest(range(1, 16)) AS INT) AS bin FROM r)
SELECT g.model, g.bin, lo + (g.bin - 1) * w AS bin_low, lo + g.bin * w AS bin_high,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM g LEFT JOIN b ON g.model = b.model AND g.bin = b.bin
"""

ERROR_EXTREMES_SQL = f"""
SELECT symbol, model, min(abs(eod_actual - eod_predicted)) AS min_abs_error,
       max(abs(eod_actual - eod_predicted)) AS max_abs_error, avg(abs(eod_actual - eod_predicted)) AS mae,
       arg_max(eod_actual, trading_date) - avg(abs(eod_actual - eod_predicted)) AS band_low,
       arg_max(eod_actual, trading_date) + avg(abs(eod_actual - eod_predicted)) AS band_high
FROM ({EOD_PREDICTIONS_SQL}) WHERE eod_actual IS NOT NULL AND eod_predicted IS NOT NULL
GROUP BY symbol, model
"""

_EOD_METRICS = f"""
SELECT * FROM ({_metrics_sql(_EOD_SCORED)}) m FULL JOIN ({DIRECTIONAL_ACCURACY_SQL}) a USING (symbol, model)
"""

HEAD_TO_HEAD_SQL = f"""
WITH m AS ({_EOD_METRICS}),
c AS (SELECT * FROM m WHERE model = 'lstm'), b AS (SELECT * FROM m WHERE model = 'prophet')
SELECT c.symbol,
  CASE WHEN c.RMSE < b.RMSE THEN 'lstm' ELSE 'prophet' END AS rmse_winner,
  CASE WHEN c.MAE < b.MAE THEN 'lstm' ELSE 'prophet' END AS mae_winner,
  CASE WHEN c.MAPE < b.MAPE THEN 'lstm' ELSE 'prophet' END AS mape_winner,
  CASE WHEN c.R2 > b.R2 THEN 'lstm' ELSE 'prophet' END AS r2_winner,
  CASE WHEN c.accuracy > b.accuracy THEN 'lstm' ELSE 'prophet' END AS accuracy_winner,
  CASE WHEN b.RMSE <> 0 THEN (b.RMSE - c.RMSE) / b.RMSE * 100 END AS rmse_gain_pct,
  c.R2 - b.R2 AS r2_diff, c.accuracy - b.accuracy AS accuracy_diff
FROM c JOIN b USING (symbol)
"""

STUDY_FORECASTS_SQL = f"""
WITH e AS (SELECT * FROM ({EOD_PREDICTIONS_SQL}) WHERE model IN ('lstm', 'prophet')),
last AS (SELECT symbol, model, arg_max_null(eod_predicted, trading_date) AS prediction FROM e GROUP BY ALL),
m AS ({_metrics_sql(_EOD_SCORED.replace("FROM (", "FROM (SELECT * FROM (", 1) + ") WHERE model IN ('lstm', 'prophet')")}),
base AS (SELECT l.symbol, l.model, l.prediction,
                CASE WHEN m.R2 IS NULL OR isnan(m.R2) THEN 0.0 ELSE greatest(0.0, least(1.0, m.R2)) END
                  AS confidence, false AS is_fallback
         FROM last l LEFT JOIN m USING (symbol, model))
SELECT * FROM base
UNION ALL
SELECT symbol, 'rnn', prediction, confidence * 0.95, true FROM base WHERE model = 'lstm'
"""

BEST_MODEL_SQL = f"""
SELECT symbol, model, RMSE FROM ({REGRESSION_METRICS_SQL}) WHERE RMSE IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY RMSE,
        CASE model WHEN 'lstm' THEN 1 WHEN 'rnn' THEN 2 WHEN 'prophet' THEN 3 ELSE 4 END) = 1
"""

_LONG_METRICS = f"""
SELECT symbol, model, metric, value FROM ({REGRESSION_METRICS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (RMSE, MAE, MAPE, R2))
"""

MODEL_RANKING_SQL = f"""
SELECT metric, model, avg(value) AS mean,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY avg(value) ASC NULLS LAST, model) AS INT) AS rank
FROM ({_LONG_METRICS}) GROUP BY metric, model
"""

MODEL_SUMMARY_SQL = f"""
SELECT model, metric, round_even(avg(value), 3) AS mean, round_even(stddev_samp(value), 3) AS std,
       round_even(min(value), 3) AS min, round_even(max(value), 3) AS max
FROM ({_LONG_METRICS}) GROUP BY model, metric
"""

RMSE_PIVOT_SQL = f"""
SELECT symbol, max(RMSE) FILTER (model = 'lstm') AS lstm, max(RMSE) FILTER (model = 'rnn') AS rnn,
       max(RMSE) FILTER (model = 'prophet') AS prophet
FROM ({REGRESSION_METRICS_SQL}) GROUP BY symbol
"""

METRIC_BOX_STATS_SQL = f"""
WITH v AS (SELECT * FROM ({_LONG_METRICS}) WHERE value IS NOT NULL AND metric IN ('RMSE', 'MAE', 'MAPE')),
q AS (SELECT model, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT model, metric, q1, median, q3,
       min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (model, metric) GROUP BY model, metric, q1, median, q3
"""

TOP_BY_MEAN_R2_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(R2) DESC, symbol) AS INT) AS rank, symbol, avg(R2) AS mean_r2
FROM ({REGRESSION_METRICS_SQL}) WHERE R2 IS NOT NULL GROUP BY symbol QUALIFY rank <= 3
"""

MODEL_RESULTS_REPORT_SQL = f"""
WITH f AS (SELECT symbol, model, arg_max_null({_nan_null('prediction')}, run_at)
             AS prediction FROM forecasts GROUP BY ALL)
SELECT symbol, model, prediction, MSE, RMSE, MAE, R2, MAPE
FROM ({REGRESSION_METRICS_SQL}) LEFT JOIN f USING (symbol, model)
"""
