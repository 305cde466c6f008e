"""Technical-indicator jobs over daily bars."""

from __future__ import annotations

from tickspark.operators import indicators as I
from tickspark.plans.market import bars_of
from tickspark.session import materialize


def price_features(spark, base):
    return I.price_features(bars_of(spark, base))


def momentum_features(spark, base):
    return I.momentum_features(bars_of(spark, base))


def volatility_features(spark, base):
    return I.volatility_features(bars_of(spark, base))


def volume_features(spark, base):
    return I.volume_features(bars_of(spark, base))


def feature_importance(spark, base):
    return I.feature_importance(bars_of(spark, base))


def indicator_forecasts(spark, base, model_path=None):
    """Held-out next closes forecast from technical indicators by one forest for all symbols.

    With ``model_path``, the fitted forest is stored there and applied as it is read back.
    """
    from pyspark.ml import PipelineModel

    cases = materialize(I.forecast_cases(bars_of(spark, base)))
    cutoff = I.case_cutoff(cases)
    model = I.fit_indicator_model(cases, cutoff)
    if model_path:
        model.save(model_path)
        model = PipelineModel.load(model_path)
    return I.apply_indicator_model(model, cases, cutoff)


# Reference SQL (DuckDB dialect) for the fixed-output indicator jobs; tests compare them.

_BARS = """
SELECT symbol, trading_date, CAST(close_price AS DOUBLE) AS close, CAST(daily_high AS DOUBLE) AS high,
       CAST(daily_low AS DOUBLE) AS low, daily_volume
FROM ({bars}) WHERE close_price IS NOT NULL
"""


def _bars_sql() -> str:
    from tickspark.plans.market import DAILY_BARS_SQL
    return _BARS.format(bars=DAILY_BARS_SQL)


PRICE_FEATURES_SQL = f"""
SELECT symbol, trading_date, close,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w * 100 END AS roc_1,
       CASE WHEN count(*) OVER w20 = 20 AND avg(close) OVER w20 <> 0 THEN close / avg(close) OVER w20 END
         AS ratio_sma,
       CASE WHEN low <> 0 THEN high / low END AS high_low_ratio
FROM ({_bars_sql()})
WINDOW w AS (PARTITION BY symbol ORDER BY trading_date),
       w20 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

VOLATILITY_FEATURES_SQL = f"""
WITH b AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev FROM ({_bars_sql()})),
t AS (SELECT *, CASE WHEN prev IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                     THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr,
             CASE WHEN prev <> 0 THEN close / prev - 1 END AS ret FROM b)
SELECT symbol, trading_date,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS upper,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS lower,
       CASE WHEN count(*) OVER w20 = 20 AND avg(close) OVER w20 <> 0
            THEN 4 * stddev_pop(close) OVER w20 / avg(close) OVER w20 END AS width,
       CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr_14,
       CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS ret_sd_20
FROM t
WINDOW w20 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

VOLUME_FEATURES_SQL = f"""
WITH b AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev FROM ({_bars_sql()}))
SELECT symbol, trading_date,
       CAST(sum(coalesce(CAST(sign(close - prev) AS BIGINT), 0) * daily_volume)
            OVER (PARTITION BY symbol ORDER BY trading_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS obv,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(CAST(daily_volume AS DOUBLE)) OVER w20 END AS vol_sma_20,
       CASE WHEN count(*) OVER w20 = 20 AND avg(daily_volume) OVER w20 <> 0
            THEN daily_volume / avg(CAST(daily_volume AS DOUBLE)) OVER w20 END AS vol_ratio
FROM b
WINDOW w20 AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""
