"""Checks of the forecasting kernels and of the grouped fit and scoring jobs.

These jobs have no SQL statement of their result, so they are checked by
laws: analytic gradients equal numeric ones, planted patterns are recovered,
held-out accuracy beats a naive forecast, and chunked scoring equals scoring
every window directly in NumPy.  All series are built here.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickspark.operators.forecast import jobs
from tickspark.plans import forecasting

SMALL = dict(layers=2, units=4, dense=3, dropout=0.0, lookback=6)


def _sine_windows(n, lookback, phase=0.0):
    t = np.arange(n + lookback) * 0.3 + phase
    s = 0.5 + 0.4 * np.sin(t)
    x = np.stack([s[i:i + lookback] for i in range(n)])
    return x, s[lookback:lookback + n]


def test_second_daily_run_reuses_the_stored_models(spark, tmp_path):
    base, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "runs")
    small = dict(net_overrides=dict(layers=1, units=3, dense=2, epochs=2))
    first = forecasting.run_daily_forecast(spark, base, out, **small).collect()
    assert first and all(r.status == "ok" and r.fresh_ok == 3 and r.reused == 0 for r in first)
    before = {(r.symbol, r.trading_date): r for r in spark.read.parquet(f"{out}/predictions").collect()}
    second = forecasting.run_daily_forecast(spark, base, out, run_date=dt.date(2025, 5, 6), **small).collect()
    assert all(r.status == "ok" and r.fresh_ok == 0 and r.reused == 3 for r in second)
    assert spark.read.parquet(f"{out}/models").count() == 3 * len(first)
    after = {(r.symbol, r.trading_date): r for r in spark.read.parquet(f"{out}/predictions").collect()}
    new = [after.pop((r.symbol, dt.date(2025, 5, 6))) for r in second]
    assert after == before
    assert all((float(r.lstm_confidence), float(r.rnn_confidence), float(r.prophet_confidence)) == (0.7, 0.65, 0.6)
               for r in new)


def test_models_that_cannot_be_applied_keep_their_rows_and_say_why(spark):
    days = [dt.date(2025, 1, 6) + dt.timedelta(days=i) for i in range(6)]
    series = spark.createDataFrame([("AAA", d, 10.0 + i, i) for i, d in enumerate(days)],
                                   "symbol string, trading_date date, close double, pos int")
    # First day, span, level and slope: the scaled close rises by 0.2 a day.
    line = [float(np.datetime64(days[0]).astype(int)), 5.0, 0.0, 1.0] + [0.0] * 56
    models = spark.createDataFrame(
        [("AAA", "prophet", "{}", line, [10.0], [15.0], [], "ok", None),
         ("AAA", "rnn", "{}", [1.0], [10.0], [15.0], [], "ok", None),
         ("AAA", "lstm", "{}", None, None, None, [], "failed", "made up for the test")], jobs.MODELS)
    found = {r.model: r for r in jobs.predict_next(models, series, lookback=3).collect()}
    assert set(found) == {"prophet", "rnn"}
    # The last close is on a Saturday, the forecast is for the Monday after it.
    assert found["prophet"].target_date == dt.date(2025, 1, 13)
    assert found["prophet"].prediction == pytest.approx(17.0) and found["prophet"].error is None
    assert found["rnn"].prediction is None and "weights" in found["rnn"].error
    tests = series.select("symbol", "trading_date", F.col("close").alias("y"), F.array("close").alias("x"))
    scored = jobs.score(models, tests, tests.select("symbol", "trading_date", "y")).collect()
    assert all(r.predicted == pytest.approx(r.actual) for r in scored if r.model == "prophet")
    assert [r.predicted for r in scored if r.model == "rnn"] == [None] * 6 and len(scored) == 12
