"""Small hand-worked cases of board text, metric tables and model rows."""

import datetime as dt

from pyspark.sql import functions as F
from tickspark.operators.bars import instant
from tickspark.operators.evaluate import metrics_table
from tickspark.plans.forecasting import with_every_symbol


def test_metrics_table_keeps_symbols_without_forecasts(spark):
    day = dt.date(2025, 3, 3)
    eod = spark.createDataFrame(
        [("AAA", "lstm", day, 10.0, 12.0), ("AAA", "lstm", day + dt.timedelta(1), 20.0, 18.0), ("BBB", "lstm", day, 5.0, None)],
        "symbol string, model string, trading_date date, eod_actual double, eod_predicted double")
    sizes = spark.createDataFrame([("AAA", 7, 3)], "symbol string, seq_train long, daily_train long")
    found = {(r.symbol, r.metric): (r.lstm, r.prophet) for r in metrics_table(eod, sizes).collect()}
    assert len(found) == 12
    assert found["AAA", "MAE"] == (2.0, None) and found["AAA", "train_samples"] == (7.0, 3.0)
    assert all(v == (None, None) for (symbol, _), v in found.items() if symbol == "BBB")


def test_symbols_without_closes_are_failed_fits(spark):
    fitted = spark.createDataFrame(
        [("AAA", "rnn", [1.0], [(1, 0.5, 0.4)], "ok", None)], "symbol string, model string, weights array<double>, "
        "history array<struct<epoch:int,loss:double,val_loss:double>>, status string, error string")
    eligible = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    rows = {r.symbol: r for r in with_every_symbol(eligible, fitted, "rnn").collect()}
    assert rows["AAA"].status == "ok" and rows["AAA"].error is None and len(rows["AAA"].history) == 1
    assert (rows["BBB"].model, rows["BBB"].status, rows["BBB"].weights, rows["BBB"].history) == ("rnn", "failed", None, [])
    assert rows["BBB"].error


def test_instants_do_not_depend_on_the_machine(spark):
    at = dt.datetime(2025, 5, 5, 12, 0)
    assert spark.range(1).select(F.date_format(instant(at), "yyyy-MM-dd HH:mm")).first()[0] == "2025-05-05 12:00"
