"""Forecasting jobs: fits, stored-model scoring and the daily forecast run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import bars as B
from tickspark.operators import cleaning as C
from tickspark.operators import evaluate as E
from tickspark.operators import predictions as P
from tickspark.operators import windows as W
from tickspark.operators.forecast import jobs as J
from tickspark.operators.forecast import refresh as N
from tickspark.operators.forecast import replay as R
from tickspark.plans import market as market_sql
from tickspark.plans.defaults import AS_OF, DAYS_BACK, RUN_DATE
from tickspark.plans.market import bars_of, ticks
from tickspark.plans.series import changes_of, close_series_of, split_windows
from tickspark.schemas import MODEL_ORDER, MODELS
from tickspark.session import materialize
from tickspark.sources import exports as X
from tickspark.sources import sinks
from tickspark.sources.tables import read_table

MODEL_COLUMNS = ["symbol", "model", "weights", "scale_min", "scale_max", "history", "status", "error"]


def stored(spark: SparkSession, base: str) -> DataFrame:
    return J.stored_models(read_table(spark, base, "fitted_models"))


def eligible_of(spark, base, min_days=45):
    return B.eligible_symbols(bars_of(spark, base), min_days)


def with_every_symbol(eligible: DataFrame, fitted: DataFrame, model: str) -> DataFrame:
    """One model row per eligible symbol; one that has no readable closes is a failed fit."""
    missing = F.col("status").isNull()
    return (eligible.select("symbol").join(fitted.drop("model"), "symbol", "left")
            .withColumn("model", F.lit(model))
            .withColumn("history", F.when(missing, F.array().cast(fitted.schema["history"].dataType))
                        .otherwise(F.col("history")))
            .withColumn("error", F.when(missing, "no readable closes").otherwise(F.col("error")))
            .withColumn("status", F.coalesce("status", F.lit("failed"))))


def fit_daily_lstm(spark, base, min_days=45, **overrides):
    """One daily LSTM per eligible symbol."""
    series = close_series_of(spark, base)
    cfg, eligible = J.daily_config("lstm", **overrides), eligible_of(spark, base, min_days)
    fitted = J.fit_daily_network(series, eligible, "lstm", cfg)
    return with_every_symbol(eligible, fitted, "lstm").select(*MODEL_COLUMNS)


def fit_daily_rnn(spark, base, min_days=45, **overrides):
    """One daily simple recurrent network per eligible symbol."""
    series = close_series_of(spark, base)
    cfg, eligible = J.daily_config("rnn", **overrides), eligible_of(spark, base, min_days)
    fitted = J.fit_daily_network(series, eligible, "rnn", cfg)
    return with_every_symbol(eligible, fitted, "rnn").select(*MODEL_COLUMNS)


def fit_intraday_lstm(spark, base):
    """One intraday LSTM per symbol on date-split, position-scaled change windows."""
    return J.fit_intraday_network(split_windows(spark, base)).select(*MODEL_COLUMNS)


def additive_training_rows(spark: SparkSession, base: str) -> DataFrame:
    changes = changes_of(spark, base)
    daily = C.daily_last_price(changes)
    return (daily.join(W.date_cutoffs(changes), "symbol")
            .filter(F.col("date") < F.col("cutoff"))
            .select("symbol", "date", F.col("price").alias("value")))


def fit_additive(spark, base):
    """One additive trend-plus-weekly model per symbol on daily prices before its cutoff."""
    return J.fit_additive_model(additive_training_rows(spark, base)).select(*MODEL_COLUMNS)


def daily_test_windows(series: DataFrame, lookback: int = 30, test_size: float = 0.2) -> DataFrame:
    seqs = W.ratio_split(W.sliding_sequences(series, lookback), test_size)
    return seqs.filter(F.col("split") == "test").select("symbol", "trading_date", "x", "y")


def loadable(spark: SparkSession, base: str) -> DataFrame:
    """The stored daily forecasters, each holding a whole model."""
    return J.stored_models(read_table(spark, base, "model_store"))


def score_holdout(spark, base):
    """Held-out forecasts of every stored ok model, in price units; nothing is fitted."""
    series = close_series_of(spark, base)
    days = (series.join(W.date_cutoffs(changes_of(spark, base)), "symbol")
            .filter(F.col("trading_date") >= F.col("cutoff"))
            .select("symbol", "trading_date", F.col("close").alias("y")))
    return J.score(loadable(spark, base), daily_test_windows(series), days).drop("error")


def predict_next(spark, base):
    """Next-close forecast of every stored ok model, with the date it targets; nothing is fitted."""
    return J.predict_next(loadable(spark, base), close_series_of(spark, base)).drop("error")


def catch_up_predictions(spark, base, symbol=None, top=None):
    """Predictions missing for past weekdays, from the models stored by then; nothing is fitted."""
    return catch_up(spark, base, read_table(spark, base, "predictions"), symbol, top)


def catch_up(spark: SparkSession, base: str, known: DataFrame, symbol: str | None = None,
             top: int | None = None) -> DataFrame:
    """Rows missing from ``known``, for all symbols, one, or the ``top`` with the largest last volume."""
    bars = bars_of(spark, base)
    if symbol is not None:
        bars = bars.filter(F.col("symbol") == symbol.strip().upper())
    if top is not None:
        bars = bars.join(B.top_by_last_volume(bars, top), "symbol", "left_semi")
    return R.catch_up_predictions(loadable(spark, base), bars, known)


def run_catch_up(spark: SparkSession, base: str, out: str, symbol: str | None = None,
                 top: int | None = None) -> None:
    """Add the missing predictions to the table under ``out``, which starts as a copy of that in ``base``.

    Stored predictions stay as they are, so a second run adds nothing.
    """
    path = f"{out}/predictions"
    if sinks.read_if_stored(spark, path) is None:
        read_table(spark, base, "predictions").write.partitionBy("trading_date").parquet(path)
    missing = catch_up(spark, base, spark.read.parquet(path), symbol, top)
    rows = (P.prediction_rows(missing.withColumn("run_at", F.current_timestamp()))
            .withColumn("model_version", F.lit(P.NEW_MODEL_VERSION)))
    rows.write.mode("append").partitionBy("trading_date").parquet(path)


def walk_forward(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    series = close_series_of(spark, base).join(eligible_of(spark, base), "symbol", "left_semi")
    return R.walk_forward(series)


def walk_forward_validation(spark, base):
    """Test closes forecast by models that are fitted anew every five days on the past only."""
    return walk_forward(spark, base)[0]


def run_walk_forward(spark: SparkSession, base: str, out: str) -> None:
    """Store the forecasts, their errors beside the naive forecast's, and failed fits under ``out``."""
    rows, models = walk_forward(spark, base)
    rows = materialize(rows)
    rows.write.parquet(f"{out}/forecasts")
    R.walk_forward_report(rows).write.parquet(f"{out}/report")
    (models.filter(F.col("status") == "failed").select("symbol", "fold", "model", "error")
     .write.parquet(f"{out}/failed_fits"))


def refresh(spark: SparkSession, base: str, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    series = close_series_of(spark, base).join(eligible_of(spark, base), "symbol", "left_semi")
    return N.refresh(models, series)


def refresh_models(spark, base):
    """Stored daily forecasters that have aged, each beside a successor fitted on newer closes."""
    return refresh(spark, base, loadable(spark, base))[0]


def run_refresh(spark: SparkSession, base: str, out: str) -> None:
    """Store each successor that does better in the model table under ``out``, which starts as a copy of ``model_store``.

    The newest model of a symbol and kind is the one in use; other models stay
    as they are.  Failed fits are recorded with their error.
    """
    path = f"{out}/models"
    if sinks.read_if_stored(spark, path) is None:
        read_table(spark, base, "model_store").write.parquet(path)
    report, successors = refresh(spark, base, sinks.newest_models(spark.read.parquet(path)))
    report = materialize(report)
    sinks.save_models(successors.join(report.filter("replaced"), ["symbol", "model"], "left_semi"), path)
    report.write.mode("append").parquet(f"{out}/refreshes")
    (successors.filter(F.col("status") == "failed").select("symbol", "model", "error")
     .write.mode("append").parquet(f"{out}/failed_refreshes"))


def models_to_train(spark, base, retrain=False):
    return J.models_to_train(eligible_of(spark, base), stored(spark, base), retrain)


def training_history(spark, base):
    return J.training_history(read_table(spark, base, "fitted_models"))


def run_summary(spark, base):
    return J.run_summary(read_table(spark, base, "fitted_models"))


@dataclass
class ForecastRun:
    """Everything one daily run produces."""
    predictions: DataFrame   # this run's prediction rows (upsert semantics applied)
    table: DataFrame         # the whole prediction table after the upsert
    models: DataFrame        # newly fitted model rows
    status: DataFrame        # per-symbol run status
    results: DataFrame       # per (symbol, model): next forecast and held-out metrics


def forecast_run(ticks_df: DataFrame, fitted: DataFrame, existing: DataFrame, as_of=AS_OF,
                 run_date: dt.date = RUN_DATE, min_days: int = 45, lookback: int = 30,
                 test_size: float = 0.2, retrain: bool = False, days_back: int = DAYS_BACK,
                 net_overrides: dict | None = None, symbol: str | None = None,
                 top: int | None = None) -> ForecastRun:
    """The daily batch: bars, eligible symbols, fit or reuse three models, forecast, blend, upsert.

    ``symbol`` limits the run to one symbol, ``top`` to those with the largest
    last daily volume.
    """
    overrides = dict(net_overrides or {})
    overrides.setdefault("lookback", lookback)
    bars = B.daily_bars(ticks_df, as_of, days_back)
    eligible = B.eligible_symbols(bars, min_days)
    if symbol is not None:
        eligible = eligible.filter(F.col("symbol") == symbol.strip().upper())
    if top is not None:
        eligible = eligible.join(B.top_by_last_volume(bars, top), "symbol", "left_semi")
    series = W.close_series(bars).join(eligible.select("symbol"), "symbol", "left_semi")
    models = J.stored_models(fitted).join(eligible.select("symbol"), "symbol", "left_semi")
    reuse = (J.usable_models(models).filter(F.col("model").isin(*MODEL_ORDER))
             if not retrain else models.limit(0))
    need = J.models_to_train(eligible, models, retrain, require_usable=True)

    fresh_nets = [J.fit_daily_network(series, need.filter(F.col("model") == cell), cell,
                                      J.daily_config(cell, **overrides), test_size)
                  for cell in J.NETWORKS]
    ranked = W.ratio_split(series.withColumnRenamed("pos", "_p"), test_size, order="_p")
    train_days = (ranked.filter(F.col("split") == "train")
                  .join(need.filter(F.col("model") == "prophet"), "symbol", "left_semi")
                  .select("symbol", F.col("trading_date").alias("date"), F.col("close").alias("value")))
    fresh = materialize(fresh_nets[0].unionByName(fresh_nets[1])
                        .unionByName(J.fit_additive_model(train_days)))

    test_days = (ranked.filter(F.col("split") == "test")
                 .select("symbol", "trading_date", F.col("close").alias("y")))
    scored = materialize(J.score(fresh, daily_test_windows(series, lookback, test_size), test_days))
    metrics = E.regression_metrics(scored)
    fresh_ok = fresh.filter(F.col("status") == "ok")
    conf = (fresh_ok.select("symbol", "model")
            .join(J.fresh_confidence(scored), ["symbol", "model"], "left")
            .select("symbol", "model", F.coalesce("confidence", F.lit(0.0)).alias("confidence"))
            .unionByName(J.reused_confidences(reuse)))
    usable = fresh_ok.select(*MODELS.fieldNames()).unionByName(reuse.select(*MODELS.fieldNames()))
    tried = materialize(J.predict_next(usable, series, lookback))
    nxt = tried.filter(F.col("prediction").isNotNull())
    long = nxt.join(conf, ["symbol", "model"]).select("symbol", "model", "prediction", "confidence")
    wide = P.blend(long, ["symbol"])
    priced = (wide.join(B.current_price(bars).select("symbol", F.col("price").alias("current_price")),
                        "symbol", "left")
              .withColumn("trading_date", F.lit(run_date))
              .withColumn("run_at", B.instant(as_of)))
    incoming = P.prediction_rows(priced)
    table = P.upsert_predictions(existing, incoming)
    rows = table.join(incoming.select("symbol", "trading_date"), ["symbol", "trading_date"], "left_semi")

    problems = [df.filter(F.col("error").isNotNull()).select("symbol", F.concat_ws(": ", "model", "error").alias("error"))
                for df in (fresh, scored, tried)]
    errors = (problems[0].unionByName(problems[1]).unionByName(problems[2]).groupBy("symbol")
              .agg(F.concat_ws("; ", F.sort_array(F.collect_set("error"))).alias("error")))
    status = (eligible.select("symbol")
              .join(fresh.groupBy("symbol").agg(F.count_if(F.col("status") == "ok").alias("_fresh_ok")),
                    "symbol", "left")
              .join(errors, "symbol", "left")
              .join(reuse.groupBy("symbol").agg(F.count(F.lit(1)).alias("_reused")), "symbol", "left")
              .join(nxt.groupBy("symbol").agg(F.count(F.lit(1)).alias("_forecasts")), "symbol", "left")
              .select("symbol",
                      F.when(F.coalesce("_forecasts", F.lit(0)) > 0, F.lit("ok")).otherwise(F.lit("error"))
                      .alias("status"),
                      F.coalesce("_fresh_ok", F.lit(0)).alias("fresh_ok"),
                      F.coalesce("_reused", F.lit(0)).alias("reused"),
                      "error"))
    results = (metrics.join(nxt.select("symbol", "model", "prediction"), ["symbol", "model"], "full_outer")
               .select("symbol", "model", "prediction", "MSE", "RMSE", "MAE", "R2", "MAPE"))
    return ForecastRun(rows, table, fresh, status, results)


PREDICTION_RUN_COLUMNS = [c for c in P.PREDICTION_COLUMNS if c != "prediction_time"]


def daily_forecast_run(spark, base, as_of=AS_OF, run_date=RUN_DATE, min_days=45, retrain=False):
    """This run's prediction rows, one per eligible symbol with at least one working model."""
    run = forecast_run(ticks(spark, base), read_table(spark, base, "fitted_models"),
                       read_table(spark, base, "predictions"), as_of, run_date, min_days,
                       retrain=retrain)
    return run.predictions.select(*PREDICTION_RUN_COLUMNS)


def run_daily_forecast(spark: SparkSession, base: str, out: str, **params) -> DataFrame:
    """Run the daily batch, store its outputs under ``out`` and return the status of each symbol.

    Models and predictions that earlier runs stored under ``out`` are used
    again; the first run starts from the tables in ``base``.  Writes newly
    fitted models (``models``), per-symbol status (``run_status``), model
    results as a headed CSV (``model_results``) and upserts the prediction
    table (``predictions``, only the touched date partitions).
    """
    models = sinks.read_if_stored(spark, f"{out}/models")
    known = sinks.read_if_stored(spark, f"{out}/predictions")
    run = forecast_run(ticks(spark, base),
                       read_table(spark, base, "fitted_models") if models is None else sinks.newest_models(models),
                       read_table(spark, base, "predictions") if known is None else known, **params)
    status = materialize(run.status)
    sinks.save_models(run.models, f"{out}/models")
    status.write.mode("append").parquet(f"{out}/run_status")
    sinks.write_report(run.results, f"{out}/model_results")
    if known is None:
        sinks.overwrite_partitions(run.table, f"{out}/predictions")
    else:
        sinks.write_upsert(run.table, run.predictions.select("trading_date"), f"{out}/predictions")
    return status


def intraday_study(spark, base):
    """The intraday study on a text export: clean, window, split, fit, reduce to EOD, compare.

    Returns the per-symbol metric-by-model comparison of the intraday network
    and the additive baseline on end-of-day values.
    """
    good, _ = X.load_tick_export(read_table(spark, base, "tick_exports"))
    export_ticks = (good.withColumn("seq", F.xxhash64(*good.columns))
                    .dropDuplicates(["symbol", "time", "latest_price"]))
    changes = C.drop_unchanged(export_ticks)
    windows = W.intraday_sequences(changes)
    cutoffs = W.date_cutoffs(changes)
    split = W.date_split(windows, cutoffs)
    model = materialize(J.fit_intraday_network(split))
    scaled = W.minmax_by_position(split).filter(F.col("split") == "test")
    tick_scores = J.score_intraday(model, scaled)
    daily = C.daily_last_price(changes).join(cutoffs, "symbol")
    base_model = J.fit_additive_model(daily.filter(F.col("date") < F.col("cutoff"))
                                      .select("symbol", "date", F.col("price").alias("value")))
    test_days = (daily.filter(F.col("date") >= F.col("cutoff"))
                 .select("symbol", F.col("date").alias("trading_date"),
                         F.col("price").cast("double").alias("y")))
    empty_windows = test_days.select("symbol", "trading_date",
                                     F.lit(None).cast("array<double>").alias("x"), "y").limit(0)
    day_scores = J.score(base_model, empty_windows, test_days).drop("error")
    eod = (E.eod_predictions(tick_scores)
           .unionByName(E.eod_predictions(
               day_scores.withColumn("time", F.col("trading_date").cast("timestamp"))
               .withColumn("seq", F.lit(0).cast("bigint")))))
    sizes = W.split_summary(split, C.daily_last_price(changes), changes).select(
        "symbol", "seq_train", "daily_train")
    return E.metrics_table(eod, sizes)


# Reference SQL (DuckDB dialect) for the model-table jobs; tests compare them.

MODELS_TO_TRAIN_SQL = f"""
WITH e AS ({market_sql.ELIGIBLE_SYMBOLS_SQL}),
w AS (SELECT symbol, unnest(['lstm', 'rnn', 'prophet']) AS model FROM e)
SELECT symbol, model FROM w
WHERE (symbol, model) NOT IN (SELECT (symbol, model) FROM fitted_models WHERE status = 'ok')
"""

TRAINING_HISTORY_SQL = """
SELECT symbol, model, h.epoch AS epoch, h.loss AS loss, h.val_loss AS val_loss
FROM (SELECT symbol, model, unnest(history) AS h FROM fitted_models)
"""

RUN_SUMMARY_SQL = """
SELECT count(*) AS processed, CAST(sum(ok) AS BIGINT) AS successful, count(*) - sum(ok) AS failed
FROM (SELECT symbol, max(CAST(status = 'ok' AS INT)) AS ok FROM fitted_models GROUP BY symbol)
"""
