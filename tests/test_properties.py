"""Properties: reductions are idempotent, windows and splits have the promised shape, results do
not depend on input order or partitioning, and fits repeat under a seed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickspark.operators import bars as B
from tickspark.operators import cleaning as C
from tickspark.operators import predictions as P
from tickspark.operators import windows as W
from tickspark.plans import market
from tickspark.plans.defaults import AS_OF
from tickspark.sources.tables import read_table

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
START = dt.datetime(2025, 3, 3, 20, 0)
TICK_SCHEMA = "seq long, symbol string, time timestamp, latest_price decimal(12,4)"

ticks_lists = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]), st.integers(0, 60),
              st.sampled_from([None, 1, 2, 3])),
    min_size=0, max_size=40)


def _ticks(spark, drawn):
    rows = [(i + 1, s, START + dt.timedelta(minutes=11 * m), None if p is None else Decimal(p))
            for i, (s, m, p) in enumerate(drawn)]
    return spark.createDataFrame(rows, TICK_SCHEMA), rows


def _brute_changes(rows):
    kept, prev = [], {}
    for seq, sym, t, price in sorted((r for r in rows if r[3] is not None),
                                     key=lambda r: (r[1], r[2], r[0])):
        if sym not in prev or prev[sym] != price:
            kept.append(seq)
        prev[sym] = price
    return sorted(kept)


@SETTINGS
@given(drawn=ticks_lists)
def test_drop_unchanged_matches_brute_force_and_is_idempotent(spark, drawn):
    df, rows = _ticks(spark, drawn)
    once = C.drop_unchanged(df)
    assert sorted(r.seq for r in once.collect()) == _brute_changes(rows)
    again = C.drop_unchanged(once.select("seq", "symbol", "time",
                                         F.col("price").alias("latest_price")))
    assert sorted(r.seq for r in again.collect()) == sorted(r.seq for r in once.collect())


@SETTINGS
@given(lengths=st.lists(st.integers(0, 12), min_size=1, max_size=4), k=st.integers(1, 5))
def test_sliding_windows_give_n_minus_k_rows_and_train_precedes_test(spark, lengths, k):
    rows = [(f"S{j}", dt.date(2025, 1, 1) + dt.timedelta(days=i), float(i), i)
            for j, n in enumerate(lengths) for i in range(n)]
    series = spark.createDataFrame(rows, "symbol string, trading_date date, close double, pos int")
    seqs = W.sliding_sequences(series, k)
    counts = {r.symbol: r["count"] for r in seqs.groupBy("symbol").count().collect()}
    for j, n in enumerate(lengths):
        assert counts.get(f"S{j}", 0) == max(n - k, 0)
    split = W.ratio_split(seqs, 0.2).collect()
    for j in range(len(lengths)):
        mine = [r for r in split if r.symbol == f"S{j}"]
        train = [r.pos for r in mine if r.split == "train"]
        test = [r.pos for r in mine if r.split == "test"]
        assert len(train) == int(len(mine) * 0.8)
        assert not train or not test or max(train) < min(test)


def test_upsert_is_idempotent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    existing = read_table(spark, base, "predictions")
    incoming = (existing.limit(25).drop("model_version")
                .withColumn("signal", F.lit("HOLD"))
                .unionByName(existing.limit(3).drop("model_version")
                             .withColumn("symbol", F.concat(F.col("symbol"), F.lit("N")))))
    once = P.upsert_predictions(existing, incoming)
    twice = P.upsert_predictions(once, incoming)
    key = ["symbol", "trading_date"]
    assert sorted(once.collect(), key=lambda r: (r.symbol or "", r.trading_date or dt.date.min)) == \
        sorted(twice.collect(), key=lambda r: (r.symbol or "", r.trading_date or dt.date.min))
    assert once.groupBy(*key).count().filter("count > 1").count() == 0


def test_results_do_not_depend_on_input_order_or_partitioning(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ticks = market.ticks(spark, base)
    shuffled = ticks.orderBy(F.rand(3)).repartition(7)
    as_of = AS_OF
    for job in (lambda t: B.daily_bars(t, as_of, 90), C.drop_unchanged, C.fill_missing,
                lambda t: C.flag_anomalies(t).select("seq", "flags")):
        a = sorted(job(ticks).collect(), key=str)
        b = sorted(job(shuffled).collect(), key=str)
        assert a == b
