"""Track record, backtest, past predictions and walk-forward folds on small hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickspark.operators.forecast import replay
from tickspark.plans import forecasting

MONDAY = dt.date(2025, 3, 3)


def bars(spark, *prices):
    days = [MONDAY + dt.timedelta(days=i) for i in range(len(prices))]
    rows = spark.createDataFrame([("AAA", d, p) for d, p in zip(days, prices)],
                                 "symbol string, trading_date date, p double")
    return rows.select("symbol", "trading_date", F.col("p").cast("decimal(12,4)").alias("close_price"))


def test_folds_cover_the_last_fifth(spark):
    series = spark.createDataFrame([("AAA", MONDAY + dt.timedelta(days=i), float(i), i) for i in range(35)],
                                   "symbol string, trading_date date, close double, pos int")
    rows = replay.held_out_folds(series, 5).orderBy("trading_date").collect()
    assert [(r.fold, r.train_closes) for r in rows] == [(1, 28)] * 5 + [(2, 33)] * 2
    assert [(r.actual, r.naive) for r in rows] == [(float(i), float(i - 1)) for i in range(28, 35)]


def test_catching_up_twice_adds_nothing_and_keeps_stored_rows(spark, sf01, tmp_path):
    missing = {(r.symbol, r.trading_date) for r in forecasting.catch_up_predictions(spark, sf01).collect()}
    before = spark.read.parquet(f"{sf01}/predictions.parquet").count()
    for _ in range(2):
        forecasting.run_catch_up(spark, sf01, str(tmp_path))
        assert spark.read.parquet(str(tmp_path / "predictions")).count() == before + len(missing)
    assert missing
