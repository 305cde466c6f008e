"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickspark.functions import (
     local_date, market_status, model_confidence, next_weekday,
     trading_signal,
)
from tickspark.operators import bars as B
from tickspark.operators import cleaning as C
from tickspark.operators import evaluate as E
from tickspark.operators import predictions as P
from tickspark.operators import windows as W
from tickspark.schemas import TICKS

# A made-up board page with one good row, one row with odd cells, a short row and a footer.
PAGE = """<table id="board_table_head"><tr class="row"><th>Security</th><th>Prev.</th></tr></table>
<table id="board_table"><tbody>
  <tr id="AAA" title=" Alpha &amp; Co "><td><b>AAA</b></td><td>10.00</td><td>10.50</td><td>+0.50</td>
    <td>▲ 5.00%</td><td>10.60</td><td>9.90</td><td>1.5M</td><td>10.25</td><td>10:15:00</td></tr>
  <tr><td>BBB</td><td>1,250.00</td><td>-</td><td>-15.00</td>
    <td>&#9660; 1.20%</td><td></td><td></td><td>12,345</td><td></td><td>10:14:30</td></tr>
  <tr><td>SHORT</td><td>1.00</td></tr>
  <tr class="row footer"><td>Total</td><td></td><td></td><td></td><td></td>
    <td></td><td></td><td></td><td></td><td></td></tr>
</tbody></table>"""


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_calendar(spark):
    t = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 59, 59),), (dt.datetime(2024, 1, 1, 21, 0),)],
                              "t timestamp")
    assert [r[0] for r in t.select(local_date("t")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    # Monday 2024-01-01 local times, as UTC (local = UTC + 3), and a Saturday.
    local = [(8, 59, 0), (9, 0, 0), (9, 30, 0), (15, 0, 59), (15, 1, 0)]
    rows = [(dt.datetime(2024, 1, 1, h - 3, m, s),) for h, m, s in local] + [(dt.datetime(2024, 1, 6, 7),)]
    got = [r[0] for r in spark.createDataFrame(rows, "t timestamp").select(market_status("t")).collect()]
    assert got == ["closed", "pre-open", "open", "open", "closed", "closed"]
    d = spark.createDataFrame([(dt.date(2024, 1, x),) for x in (4, 5, 6, 7)], "d date")
    assert [r[0] for r in d.select(next_weekday("d")).collect()] == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 8)]


def test_confidence_and_signal(spark):
    r2 = spark.createDataFrame([(-0.16,), (0.8,), (None,), (float("nan"),)], "r double")
    assert [r[0] for r in r2.select(model_confidence("r")).collect()] == [0.0, 0.8, 0.0, 0.0]
    pairs = [(101.0, 100.0), (101.01, 100.0), (99.0, 100.0), (98.99, 100.0), (None, 100.0), (5.0, 0.0),
             (29.53, 28.95), (3.48, 3.23), (10.90, 10.50), (5.06, 4.79), (8.79, 8.90)]
    df = spark.createDataFrame(pairs, "p double, c double")
    got = [r[0] for r in df.select(trading_signal("p", "c")).collect()]
    assert got == ["HOLD", "BUY", "HOLD", "SELL", "HOLD", "HOLD", "BUY", "BUY", "BUY", "BUY", "SELL"]


def ticks_df(spark, rows):
    """rows: (seq, symbol, time, price, volume)."""
    full = [(t, s, "", None if p is None else Decimal(str(p)), None, None, None, "NEUTRAL", None, None, None,
             v, "-", seq, t.date()) for seq, s, t, p, v in rows]
    return spark.createDataFrame(full, TICKS)


def test_daily_bar_keeps_null_close(spark):
    t0 = dt.datetime(2024, 1, 2, 7)
    df = ticks_df(spark, [(1, "X", t0, 10, 100), (2, "X", t0 + dt.timedelta(minutes=1), 11, 150),
                          (3, "X", t0 + dt.timedelta(minutes=2), None, 150)])
    bar = B.daily_bars(df, dt.datetime(2024, 1, 3), 10).first()
    assert bar.close_price is None and bar.daily_volume == 400 and bar.ticks == 3


def test_drop_unchanged_across_days(spark):
    prices = [10, 10, None, 10, 11, 11, 10]
    rows = [(i + 1, "X", dt.datetime(2024, 1, 1 + i, 7), p, 0) for i, p in enumerate(prices)]
    got = C.drop_unchanged(ticks_df(spark, rows)).orderBy("time").collect()
    assert [float(r.price) for r in got] == [10.0, 11.0, 10.0]


def test_fill_missing_across_days(spark):
    rows = [(1, "X", dt.datetime(2024, 1, 1, 7), 5, None), (2, "X", dt.datetime(2024, 1, 2, 7), None, 3),
            (3, "X", dt.datetime(2024, 1, 3, 7), None, 1), (4, "Y", dt.datetime(2024, 1, 1, 7), None, 1)]
    got = {r.seq: (r.price, r.volume, r.filled) for r in C.fill_missing(ticks_df(spark, rows)).collect()}
    assert got == {1: (Decimal("5.0000"), 0, False), 2: (Decimal("5.0000"), 3, True),
                   3: (Decimal("5.0000"), 1, True), 4: (None, 1, False)}


def series_df(spark, values, symbol="X"):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trading_date date, close double, pos int")


def test_windows_and_splits(spark):
    s = series_df(spark, [1, 2, 3, 4, 5])
    seqs = W.sliding_sequences(s, 3).orderBy("pos").collect()
    assert [(r.x, r.y) for r in seqs] == [([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0)]
    assert W.last_sequence(s, 3).first().x == [3.0, 4.0, 5.0]
    bars45 = series_df(spark, range(45))
    split = W.ratio_split(W.sliding_sequences(bars45, 30)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 12, "test": 3}


@pytest.mark.parametrize("n,train,test", [(78, 60, 18), (61, 60, 1), (60, 48, 12)])
def test_date_cutoff(spark, n, train, test):
    rows = [("X", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(n)]
    changes = spark.createDataFrame(rows, "symbol string, trading_date date")
    cutoff = W.date_cutoffs(changes).first().cutoff
    assert sum(1 for _, d in rows if d < cutoff) == train and sum(1 for _, d in rows if d >= cutoff) == test


def test_minmax_scale(spark):
    got = W.minmax_scale(series_df(spark, [10, 15, 20])).orderBy("pos").collect()
    assert [r.scaled for r in got] == [0.0, 0.5, 1.0]
    flat = W.minmax_scale(series_df(spark, [7, 7])).collect()
    assert [r.scaled for r in flat] == [0.0, 0.0]


def test_metrics_and_direction(spark):
    rows = [("X", "lstm", 1, dt.datetime(2024, 1, i + 1), dt.date(2024, 1, i + 1), a, p)
            for i, (a, p) in enumerate([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)])]
    scored = spark.createDataFrame(rows, "symbol string, model string, seq long, time timestamp, "
                                         "trading_date date, actual double, predicted double")
    m = E.regression_metrics(scored).first()
    assert m.MSE == pytest.approx(5.666667, abs=1e-5) and m.RMSE == pytest.approx(2.380476, abs=1e-5)
    assert m.MAE == pytest.approx(2.333333, abs=1e-5) and m.R2 == pytest.approx(0.915, abs=1e-9)
    assert m.MAPE == pytest.approx(13.333333, abs=1e-5)
    eod = spark.createDataFrame(
        [("X", "m", dt.date(2024, 1, i + 1), a, p) for i, (a, p) in
         enumerate([(10.0, 10.0), (11.0, 12.0), (11.0, 11.0), (10.0, 12.0)])],
        "symbol string, model string, trading_date date, eod_actual double, eod_predicted double")
    assert E.directional_accuracy(eod).first().accuracy == pytest.approx(66.6667, abs=1e-4)


@pytest.mark.parametrize("forecasts,pred,conf", [
    ([("lstm", 10.0, 0.70), ("rnn", 11.0, 0.65), ("prophet", 12.0, 0.60)], 10.9487, 0.65),
    ([("lstm", 10.0, 0.9), ("rnn", 11.0, 0.0)], 10.0, 0.3),
    ([("lstm", 10.0, 0.0), ("rnn", 11.0, 0.0), ("prophet", 12.0, 0.0)], None, None),
])
def test_blend(spark, forecasts, pred, conf):
    long = spark.createDataFrame([("X",) + f for f in forecasts],
                                 "symbol string, model string, prediction double, confidence double")
    row = P.blend(long, ["symbol"]).first()
    if pred is None:
        assert row.ensemble_pred is None and row.ensemble_confidence is None
    else:
        assert row.ensemble_pred == pytest.approx(pred, abs=1e-4)
        assert row.ensemble_confidence == pytest.approx(conf, abs=1e-9)


def test_upsert_keeps_version_and_nulls(spark):
    from tickspark.schemas import PREDICTIONS
    key = ("X", dt.date(2024, 1, 10))
    old = spark.createDataFrame([key + (None, None, Decimal(5), None, None, None, None, None, None, None,
                                        "HOLD", "v0", dt.datetime(2024, 1, 10))], PREDICTIONS)
    new = old.drop("model_version").withColumn("rnn_pred", F.lit(None).cast("decimal(12,4)"))
    other = spark.createDataFrame([("Y", dt.date(2024, 1, 10)) + (None,) * 10 + ("HOLD", None,
                                   dt.datetime(2024, 1, 10))], PREDICTIONS).drop("model_version")
    out = {r.symbol: r for r in P.upsert_predictions(old, new.unionByName(other)).collect()}
    assert out["X"].rnn_pred is None and out["X"].model_version == "v0"
    assert out["Y"].model_version == "v1.0"


def test_fresh_prediction_window(spark):
    rows = [("A", dt.date(2024, 1, 3), dt.datetime(2024, 1, 3), Decimal(0), Decimal(7), "BUY"),
            ("B", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), Decimal(1), Decimal(1), "BUY")]
    preds = spark.createDataFrame(rows, "symbol string, trading_date date, prediction_time timestamp, "
                                        "predicted_close decimal(12,4), ensemble_pred decimal(12,4), "
                                        "signal string")
    got = P.fresh_predictions(preds, dt.date(2024, 1, 10), 7).collect()
    assert [(r.symbol, r.price) for r in got] == [("A", Decimal("7.0000"))]
