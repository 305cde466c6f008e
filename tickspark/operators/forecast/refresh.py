"""Renewal of stored daily forecasters that have aged: a successor has to do better on the latest closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions import local_date
from tickspark.operators.forecast import additive, jobs, nets
from tickspark.operators.windows import sliding_sequences
from tickspark.session import EXCHANGE_TZ, materialize

TEST_CLOSES = 10


def due_models(models: DataFrame, series: DataFrame, closes: int = TEST_CLOSES, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Stored ok models that at least ``closes`` daily closes have followed."""
    trained = models.filter(F.col("status") == "ok").withColumn("_trained", local_date("trained_at", tz))
    aged = (trained.select("symbol", "model", "_trained").join(series.select("symbol", "trading_date"), "symbol")
            .filter(F.col("trading_date") > F.col("_trained")).groupBy("symbol", "model").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= closes))
    return trained.join(aged, ["symbol", "model"], "left_semi").drop("_trained")


def fit_successors(due: DataFrame, past: DataFrame, configs: dict[str, nets.NetConfig] | None = None,
                   cfg: additive.AdditiveConfig = jobs.ADDITIVE) -> DataFrame:
    """A newly fitted model of the same kind for each due one, on the closes in ``past`` alone."""
    of = lambda model: due.filter(F.col("model") == model).select("symbol")
    days = past.join(of("prophet"), "symbol", "left_semi")
    fitted = jobs.fit_additive_model(days.select("symbol", F.col("trading_date").alias("date"),
                                                 F.col("close").alias("value")), cfg)
    for cell, net in (configs or {c: jobs.daily_config(c) for c in jobs.NETWORKS}).items():
        fitted = fitted.unionByName(jobs.fit_daily_network(past, of(cell), cell, net))
    return fitted


def mean_errors(models: DataFrame, windows: DataFrame, days: DataFrame, name: str, closes: int = TEST_CLOSES) -> DataFrame:
    """Mean absolute error per symbol and model over the test closes; NULL if one could not be forecast."""
    scored = jobs.score(models, windows, days).groupBy("symbol", "model")
    return scored.agg(F.when(F.count("predicted") == closes, F.avg(F.abs(F.col("actual") - F.col("predicted")))).alias(name))


def refresh(models: DataFrame, series: DataFrame, closes: int = TEST_CLOSES,
            configs: dict[str, nets.NetConfig] | None = None) -> tuple[DataFrame, DataFrame]:
    """Compare each due model with a successor on the symbol's last ``closes`` closes.

    Returns a report with both errors and whether the successor takes over, and
    the successors themselves, failed fits included.  A successor never sees
    the closes that it is tested on.
    """
    due = materialize(due_models(models, series, closes))
    series = materialize(series.join(due.select("symbol").distinct(), "symbol", "left_semi"))
    ends = series.groupBy("symbol").agg((F.max("pos") - closes).alias("_end"))
    dated = series.join(ends, "symbol")
    past = dated.filter(F.col("pos") <= F.col("_end")).drop("_end")
    tests = dated.filter(F.col("pos") > F.col("_end")).select("symbol", "trading_date", F.col("close").alias("y"))
    lookback = next(iter(configs.values())).lookback if configs else jobs.DAILY_NET.lookback
    windows = (sliding_sequences(series, lookback).select("symbol", "trading_date", "x", "y")
               .join(tests.select("symbol", "trading_date"), ["symbol", "trading_date"], "left_semi"))
    successors = materialize(fit_successors(due, past, configs))
    old, new = F.col("stored_MAE"), F.col("new_MAE")
    report = (due.select("symbol", "model", "trained_at")
              .join(mean_errors(due, windows, tests, "stored_MAE", closes), ["symbol", "model"], "left")
              .join(mean_errors(successors, windows, tests, "new_MAE", closes), ["symbol", "model"], "left")
              .withColumn("replaced", new.isNotNull() & (old.isNull() | F.coalesce(old > new, F.lit(False)))))
    return report, successors
