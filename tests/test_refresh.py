"""Aged models are replaced only by successors that forecast the latest closes better."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickspark.operators.forecast import jobs, refresh
from tickspark.plans import forecasting

FIRST = dt.date(2025, 2, 3)
SMALL = {c: jobs.daily_config(c, units=4, dense=3, epochs=2, lookback=10) for c in jobs.NETWORKS}


def series(spark, last=lambda i, y: y):
    rows = [(s, FIRST + dt.timedelta(days=i), last(i, 10 + i / 10 + math.sin(i)), i) for s in ("AAA", "BBB") for i in range(50)]
    return spark.createDataFrame(rows, "symbol string, trading_date date, close double, pos int")


def stored(spark, fitted):
    """AAA's models are old, BBB's were trained one close too late to be due."""
    at = F.when(F.col("symbol") == "AAA", F.lit("2025-02-20 12:00:00")).otherwise("2025-03-15 12:00:00")
    return fitted.withColumn("trained_at", at.cast("timestamp")).persist()


@pytest.fixture(scope="module")
def models(spark):
    early = series(spark).filter("pos < 15").select("symbol", F.col("trading_date").alias("date"), F.col("close").alias("value"))
    good = jobs.fit_additive_model(early)
    broken = good.withColumn("model", F.lit("rnn"))
    return stored(spark, good.unionByName(broken))


def test_only_aged_models_are_compared(spark, models):
    report, _ = refresh.refresh(models, series(spark), configs=SMALL)
    rows = {r.model: r for r in report.collect()}
    assert set(rows) == {"prophet", "rnn"} and {r.symbol for r in rows.values()} == {"AAA"}
    # The stored network holds another model's weights, so any successor is better.
    assert rows["rnn"].stored_MAE is None and rows["rnn"].new_MAE is not None and rows["rnn"].replaced
    assert rows["prophet"].replaced == (rows["prophet"].new_MAE < rows["prophet"].stored_MAE)


def test_successors_do_not_see_the_test_closes(spark, models):
    fits = [refresh.refresh(models, series(spark, change), configs=SMALL)[1]
            .select("model", F.xxhash64("weights", "scale_min", "scale_max")).collect()
            for change in (lambda i, y: y, lambda i, y: y if i < 40 else 99.0)]
    assert sorted(fits[0]) == sorted(fits[1])


def test_a_second_run_replaces_nothing(spark, sf01, tmp_path):
    forecasting.run_refresh(spark, sf01, str(tmp_path))
    read = lambda: spark.read.parquet(str(tmp_path / "models"))
    before, won = read().count(), spark.read.parquet(str(tmp_path / "refreshes")).filter("replaced").count()
    assert before == spark.read.parquet(f"{sf01}/model_store.parquet").count() + won and won
    forecasting.run_refresh(spark, sf01, str(tmp_path))
    assert read().filter("status = 'ok' AND trained_at > '2026-01-01'").count() == won
