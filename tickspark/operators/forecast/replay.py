"""Past days forecast as they would have been: from what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import local_date, next_weekday, reused_confidence, trading_signal
from tickspark.operators import predictions as P
from tickspark.operators.forecast import additive, jobs, nets
from tickspark.operators.windows import DAILY_LOOKBACK, close_series, sliding_sequences
from tickspark.schemas import MODEL_ORDER
from tickspark.session import EXCHANGE_TZ, materialize

FOLD_DAYS = 5


def unpredicted_days(bars: DataFrame, predictions: DataFrame, min_days: int = 45,
                     lookback: int = DAILY_LOOKBACK) -> DataFrame:
    """Weekdays with a close, ``min_days`` bars so far and no stored prediction.

    ``x`` holds the last ``lookback`` closes up to and including the day's.
    """
    by_day = Window.partitionBy("symbol").orderBy("trading_date")
    history = bars.select("symbol", "trading_date", F.row_number().over(by_day).alias("_days"))
    last = F.collect_list("close").over(by_day.rowsBetween(1 - lookback, 0))
    return (close_series(bars).withColumn("x", last).join(history, ["symbol", "trading_date"])
            .filter((F.weekday("trading_date") < 5) & (F.col("_days") >= min_days))
            .join(predictions.select("symbol", "trading_date"), ["symbol", "trading_date"], "left_anti")
            .select("symbol", "trading_date", "x", F.col("close").alias("y")))


CATCH_UP_COLUMNS = (["symbol", "trading_date", "current_price"] + [f"{m}_pred" for m in MODEL_ORDER]
                    + ["ensemble_pred"] + [f"{m}_confidence" for m in MODEL_ORDER]
                    + ["ensemble_confidence", "signal"])


def catch_up_predictions(models: DataFrame, bars: DataFrame, predictions: DataFrame, min_days: int = 45,
                         lookback: int = DAILY_LOOKBACK, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Predictions missing for past days, from models that were stored by then; nothing is fitted.

    A day that no stored model can forecast has no row.
    """
    ready = models.filter(F.col("status") == "ok").withColumn("_trained", local_date("trained_at", tz))
    oldest = ready.groupBy("symbol").agg(F.min("_trained").alias("_oldest"))
    days = (unpredicted_days(bars, predictions, min_days, lookback).join(oldest, "symbol")
            .filter(F.col("trading_date") >= F.col("_oldest")).drop("_oldest"))
    # The additive model forecasts the weekday after; weekdays map one to one onto their successors.
    targets = days.select("symbol", next_weekday("trading_date").alias("trading_date"), "y")
    scored = jobs.score(ready, days.filter(F.size("x") == lookback), targets)
    day = F.col("trading_date")
    made_on = F.when(F.col("model").isin(*jobs.NETWORKS), day).otherwise(
        F.date_sub(day, F.when(F.weekday(day) == 0, 3).otherwise(1)))
    known = (scored.withColumn("trading_date", made_on).filter(F.col("predicted").isNotNull())
             .join(ready.select("symbol", "model", "_trained"), ["symbol", "model"])
             .filter(F.col("trading_date") >= F.col("_trained"))
             .select("symbol", "trading_date", "model", F.col("predicted").alias("prediction"),
                     reused_confidence("model").alias("confidence")))
    wide = P.blend(known, ["symbol", "trading_date"])
    prices = bars.select("symbol", "trading_date", F.col("close_price").alias("current_price"))
    return (wide.join(prices, ["symbol", "trading_date"])
            .withColumns({f"{m}_confidence": F.coalesce(f"{m}_confidence", F.lit(0.0)) for m in MODEL_ORDER})
            .withColumn("signal", trading_signal("ensemble_pred", "current_price")).select(*CATCH_UP_COLUMNS))


def _fold_key() -> F.Column:
    return F.concat_ws(":", "fold", "symbol")


def held_out_folds(series: DataFrame, fold_days: int = FOLD_DAYS) -> DataFrame:
    """The last fifth of each symbol's closes in folds of ``fold_days``, numbered from 1.

    ``train_closes`` counts the closes before the fold, ``naive`` is the close before the day's.
    """
    whole = Window.partitionBy("symbol")
    return (series.withColumn("_first", F.expr("count(*) OVER (PARTITION BY symbol) * 4 DIV 5"))
            .withColumn("naive", F.lag("close").over(whole.orderBy("pos")))
            .filter(F.col("pos") >= F.col("_first"))
            .withColumn("fold", (F.floor((F.col("pos") - F.col("_first")) / fold_days) + 1).cast("int"))
            .withColumn("train_closes", (F.col("_first") + (F.col("fold") - 1) * fold_days).cast("int"))
            .select("symbol", "trading_date", "fold", "train_closes", F.col("close").alias("actual"), "naive"))


def walk_forward(series: DataFrame, fold_days: int = FOLD_DAYS, configs: dict[str, nets.NetConfig] | None = None,
                 cfg: additive.AdditiveConfig = jobs.ADDITIVE) -> tuple[DataFrame, DataFrame]:
    """Forecasts of each test close by models fitted on the closes before its fold, and those models.

    Each fold of a symbol is fitted as if it were a symbol of its own whose
    series ends there, so scaling and early stopping see nothing later and
    folds train in parallel.  A failed fit leaves NULL forecasts.
    """
    configs = configs or {cell: jobs.daily_config(cell) for cell in jobs.NETWORKS}
    tests = held_out_folds(series, fold_days)
    folds = tests.select("symbol", "fold", "train_closes").distinct()
    past = (series.join(folds, "symbol").filter(F.col("pos") < F.col("train_closes"))
            .select(_fold_key().alias("symbol"), "trading_date", "close", "pos"))
    models = jobs.fit_additive_model(past.select("symbol", F.col("trading_date").alias("date"),
                                                 F.col("close").alias("value")), cfg)
    for cell, net in configs.items():
        models = models.unionByName(jobs.fit_daily_network(past, past.select("symbol").distinct(), cell, net))
    models = materialize(models)
    days = tests.select(_fold_key().alias("symbol"), "trading_date", F.col("actual").alias("y"))
    lookback = next(iter(configs.values())).lookback
    windows = (tests.join(sliding_sequences(series, lookback), ["symbol", "trading_date"])
               .select(_fold_key().alias("symbol"), "trading_date", "x", "y"))
    scored = jobs.score(models, windows, days).select(F.col("symbol").alias("_key"), "model", "trading_date",
                                                      "predicted")
    rows = (tests.withColumn("_key", _fold_key())
            .withColumn("model", F.explode(F.array(*[F.lit(m) for m in MODEL_ORDER])))
            .join(scored, ["_key", "model", "trading_date"], "left")
            .select("symbol", "model", "trading_date", "fold", "train_closes", "actual", "naive", "predicted"))
    fold = F.substring_index("symbol", ":", 1)
    fitted = (models.withColumn("fold", fold.cast("int"))
              .withColumn("symbol", F.expr("substring(symbol, length(substring_index(symbol, ':', 1)) + 2)")))
    return rows, fitted


def walk_forward_report(rows: DataFrame) -> DataFrame:
    """RMSE and MAE per symbol and model, beside those of repeating the last close on the same days."""
    made = rows.filter(F.col("predicted").isNotNull())
    error, naive = F.col("actual") - F.col("predicted"), F.col("actual") - F.col("naive")
    return made.groupBy("symbol", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("RMSE"), F.avg(F.abs(error)).alias("MAE"),
        F.sqrt(F.avg(naive * naive)).alias("naive_RMSE"), F.avg(F.abs(naive)).alias("naive_MAE"))
