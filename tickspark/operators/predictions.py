"""Blending forecasts into predictions, the prediction table's upsert, and serving queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import nan_to_null, pct_change, trading_signal
from tickspark.operators.sequential import order_struct, time_seq_key, with_group_values
from tickspark.schemas import CONF, MODEL_ORDER, PRICE, PREDICTION_CONFIDENCES, PREDICTION_PRICES

NEW_MODEL_VERSION = "v1.0"
ENSEMBLE_MODELS = 3

LATEST_COLUMNS = ["symbol", "trading_date", "current_price", "predicted_close", "ensemble_pred",
                  "ensemble_confidence", "signal", "model_version", "prediction_time"]


def _date(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    return F.to_date(F.lit(str(value)))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Newest prediction per symbol by ``prediction_time``, ties to the later ``trading_date``."""
    cols = predictions.columns
    return (predictions.groupBy("symbol")
            .agg(F.max_by(F.struct(*cols), order_struct("prediction_time", "trading_date")).alias("r"))
            .select("r.*"))


def display_price(predicted_close="predicted_close", ensemble_pred="ensemble_pred") -> F.Column:
    """``predicted_close``, else ``ensemble_pred``; zero counts as missing."""
    def nz(c):
        c = F.col(c)
        return F.when(c != 0, c)
    return F.coalesce(nz(predicted_close), nz(ensemble_pred))


def fresh_predictions(predictions: DataFrame, today, days: int = 7) -> DataFrame:
    """Per symbol, among rows dated within ``days`` of ``today``: the latest date, then time."""
    recent = predictions.filter(F.col("trading_date") >= F.date_sub(_date(today), days))
    return (recent.groupBy("symbol")
            .agg(F.max_by(F.struct("trading_date", "prediction_time", "predicted_close",
                                   "ensemble_pred", "signal"),
                          order_struct("trading_date", "prediction_time")).alias("r"))
            .select("symbol", "r.trading_date", "r.prediction_time",
                    display_price("r.predicted_close", "r.ensemble_pred").alias("price"), "r.signal"))


def with_fresh_prediction(rows: DataFrame, predictions: DataFrame, symbol: str, today: str, days: int = 7) -> DataFrame:
    """Add ``prediction`` and ``signal``: what :func:`fresh_predictions` gives for each row's own ``today``.

    That is the newest prediction of the row's symbol, unless it is too old by
    then, so one row per symbol is joined whatever the number of dates.
    """
    newest = (predictions.groupBy(F.col("symbol").alias("_symbol"))
              .agg(F.max_by(F.struct("trading_date", "predicted_close", "ensemble_pred", "signal"),
                            order_struct("trading_date", "prediction_time")).alias("_p")))
    fresh = F.col("_p.trading_date") >= F.date_sub(today, days)
    return (rows.join(newest, F.col(symbol) == F.col("_symbol"), "left")
            .withColumn("prediction", F.when(fresh, display_price("_p.predicted_close", "_p.ensemble_pred")))
            .withColumn("signal", F.when(fresh, F.col("_p.signal"))).drop("_symbol", "_p"))


HIGH_CONFIDENCE = 0.7


def high_confidence_signals(latest: DataFrame, min_confidence: float = HIGH_CONFIDENCE) -> DataFrame:
    """Newest predictions with confidence strictly above ``min_confidence`` and a BUY or SELL."""
    return (latest.filter((F.col("ensemble_confidence") > min_confidence)
                          & F.col("signal").isin("BUY", "SELL"))
            .select("symbol", "trading_date", "signal", "ensemble_confidence", "predicted_close",
                    "current_price"))


def prediction_history(predictions: DataFrame, symbol: str, n: int = 100) -> DataFrame:
    """One symbol's newest ``n`` predictions by prediction time (then date), ranked from 1."""
    one = predictions.filter(F.col("symbol") == symbol.strip().upper())
    order = [F.desc("prediction_time"), F.desc("trading_date")]
    top = one.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "trading_date", "prediction_time", "predicted_close", "signal")


def latest_runs(forecasts: DataFrame) -> DataFrame:
    """Forecast rows of the latest run per (symbol, trading_date); repeats once, NaN as NULL."""
    dedup = forecasts.dropDuplicates(["symbol", "model", "run_at", "trading_date"])
    return (with_group_values(dedup, ["symbol", "trading_date"], F.max("run_at").alias("_last"))
            .filter(F.col("run_at") == F.col("_last")).drop("_last")
            .withColumn("prediction", nan_to_null("prediction"))
            .withColumn("confidence", nan_to_null("confidence")))


def blend(long: DataFrame, keys: list[str], models=MODEL_ORDER) -> DataFrame:
    """Confidence-weighted mean of model forecasts, one wide row per key.

    Weight = confidence where prediction and confidence are both non-NULL and
    non-zero.  ``ensemble_confidence`` = total weight / 3 even when models are
    missing; both are NULL without weight.
    """
    p, c = F.col("prediction"), F.col("confidence")
    weight = F.when(p.isNotNull() & c.isNotNull() & (p != 0) & (c != 0), c)
    agg = long.groupBy(*keys).agg(
        *[F.max(F.when(F.col("model") == m, p)).alias(f"{m}_pred") for m in models],
        *[F.max(F.when(F.col("model") == m, c)).alias(f"{m}_confidence") for m in models],
        F.sum(p * weight).alias("_pw"), F.sum(weight).alias("_w"))
    has = F.col("_w").isNotNull() & (F.col("_w") != 0)
    return (agg.withColumn("ensemble_pred", F.when(has, F.col("_pw") / F.col("_w")))
            .withColumn("ensemble_confidence", F.when(has, F.col("_w") / ENSEMBLE_MODELS))
            .drop("_pw", "_w"))


def ensemble_forecasts(forecasts: DataFrame) -> DataFrame:
    """Blend of each (symbol, run date)'s latest run into one wide row."""
    wide = blend(latest_runs(forecasts), ["symbol", "trading_date", "run_at"])
    return wide.select("symbol", "trading_date", "run_at",
                       *[f"{m}_pred" for m in MODEL_ORDER],
                       *[f"{m}_confidence" for m in MODEL_ORDER],
                       "ensemble_pred", "ensemble_confidence")


def signal_from_forecast(predictions: DataFrame) -> DataFrame:
    """Recomputed signal of each stored prediction and whether the stored one agrees."""
    sig = trading_signal("predicted_close", "current_price")
    return predictions.select(
        "symbol", "trading_date", pct_change("predicted_close", "current_price").alias("change"),
        sig.alias("signal"),
        F.coalesce(sig == F.col("signal"), F.lit(False)).alias("agrees"))


def last_price_on_or_before(ticks: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``(symbol, trading_date)`` of ``wanted``: the last non-NULL tick price up to that date.

    Ticks are first reduced to one last price per symbol and day; the as-of
    lookup then runs over that daily table.
    """
    daily = (ticks.filter(F.col("latest_price").isNotNull())
             .groupBy("symbol", "trading_date")
             .agg(F.max_by("latest_price", time_seq_key()).alias("_p")))
    keys = wanted.select("symbol", "trading_date").distinct().withColumn("_want", F.lit(True))
    both = daily.join(keys, ["symbol", "trading_date"], "full_outer")
    w = (Window.partitionBy("symbol").orderBy("trading_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("current_price", F.last("_p", ignorenulls=True).over(w))
            .filter(F.col("_want")).select("symbol", "trading_date", "current_price"))


def prediction_rows(wide: DataFrame, time_col: str = "run_at") -> DataFrame:
    """Typed prediction rows from blended forecasts with ``current_price`` attached."""
    return wide.select(
        "symbol", "trading_date",
        F.col("current_price").cast(PRICE).alias("current_price"),
        *[F.col(f"{m}_pred").cast(PRICE).alias(f"{m}_pred") for m in MODEL_ORDER],
        F.col("ensemble_pred").cast(PRICE).alias("ensemble_pred"),
        F.col("ensemble_pred").cast(PRICE).alias("predicted_close"),
        *[F.col(f"{m}_confidence").cast(CONF).alias(f"{m}_confidence") for m in MODEL_ORDER],
        F.col("ensemble_confidence").cast(CONF).alias("ensemble_confidence"),
        trading_signal("ensemble_pred", "current_price").alias("signal"),
        F.col(time_col).alias("prediction_time"))


PREDICTION_COLUMNS = (["symbol", "trading_date"] + PREDICTION_PRICES + PREDICTION_CONFIDENCES
                      + ["signal", "model_version", "prediction_time"])


def upsert_predictions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The prediction table after upserting ``incoming`` on ``(symbol, trading_date)``.

    A matched key takes every price, confidence, signal and prediction time
    from ``incoming`` (NULLs included) and keeps its stored ``model_version``;
    new keys get ``v1.0``; untouched keys are unchanged.
    """
    old = existing.dropDuplicates(["symbol", "trading_date"]).withColumn("_old", F.lit(True))
    new = incoming.select([F.col(c).alias(f"n_{c}") if c not in ("symbol", "trading_date") else F.col(c)
                           for c in incoming.columns]).withColumn("_new", F.lit(True))
    both = old.join(new, ["symbol", "trading_date"], "full_outer")
    replaced = PREDICTION_PRICES + PREDICTION_CONFIDENCES + ["signal", "prediction_time"]
    out = [F.col("symbol"), F.col("trading_date")]
    for c in replaced:
        out.append(F.when(F.col("_new"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(F.col("_old"), F.col("model_version")).otherwise(F.lit(NEW_MODEL_VERSION))
               .alias("model_version"))
    return both.select(*out).select(*PREDICTION_COLUMNS)


def touched_dates(incoming: DataFrame) -> DataFrame:
    """The ``trading_date`` partitions an upsert rewrites."""
    return incoming.select("trading_date").distinct()


def forecast_overlay(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Close history plus each model's latest forecast dated one calendar day after the last bar."""
    hist = (bars.filter(F.col("close_price").isNotNull())
            .select("symbol", F.lit("close").alias("series"), F.col("trading_date").alias("date"),
                    F.col("close_price").cast("double").alias("value")))
    last_date = hist.groupBy("symbol").agg(F.max("date").alias("_last"))
    latest = (forecasts.groupBy("symbol", "model")
              .agg(F.max_by(nan_to_null("prediction"), "run_at").alias("value"))
              .filter(F.col("value").isNotNull()))
    points = (latest.join(last_date, "symbol")
              .select("symbol", F.col("model").alias("series"),
                      F.date_add("_last", 1).alias("date"), "value"))
    with_fc = points.select("symbol").distinct()
    return hist.join(with_fc, "symbol", "left_semi").unionByName(points)


def display_text(price) -> F.Column:
    """Price rounded half-up to two decimals as plain text, ``--`` when NULL."""
    return F.coalesce(F.col(price).cast("decimal(12,2)").cast("string"), F.lit("--"))


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
