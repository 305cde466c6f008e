"""Serving helpers: JSON records round-trip; scaling inverts; ordered heads."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tickspark.operators import market as M
from tickspark.operators import windows as W
from tickspark.plans import market


def _base(name="odd"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_latest_quotes_records_round_trip(spark):
    quotes = market.latest_quotes(spark, _base())
    parsed = market.latest_quotes_json(spark, _base()).select(
        F.from_json("record", quotes.schema).alias("r")).select("r.*")
    assert sorted(parsed.collect(), key=str) == sorted(quotes.collect(), key=str)


def test_json_records_keep_nulls_and_round_trip(spark):
    # Made-up rows with NULLs for the test.
    df = spark.createDataFrame([("AAA", None, 1.5), ("BBB", 3, None)], "s string, n int, x double")
    recs = M.json_records(df).collect()
    assert json.loads(recs[0].record) == {"s": "AAA", "n": None, "x": 1.5}
    back = M.json_records(df).select(F.from_json("record", df.schema).alias("r")).select("r.*")
    assert back.collect() == df.collect()


def test_minmax_invert_undoes_scaling(spark):
    series = spark.createDataFrame(
        [("AAA", i, float(v)) for i, v in enumerate([3, 7, 5, 9])] + [("FLAT", 0, 4.0), ("FLAT", 1, 4.0)],
        "symbol string, pos int, close double")
    scaled = W.minmax_scale(series)
    back = scaled.select("close", W.minmax_invert("scaled", "lo", "hi").alias("b")).collect()
    assert all(abs(r.close - r.b) < 1e-12 for r in back)


def test_ordered_head_is_the_sorted_prefix(spark):
    ticks = market.ticks(spark, _base())
    head = W.ordered_head(ticks.select("symbol", "time", "seq"), 10, ["symbol", "time", "seq"]).collect()
    full = ticks.select("symbol", "time", "seq").orderBy("symbol", "time", "seq").collect()
    assert head == full[:10]


def test_market_overview_equals_its_parts(spark):
    for folder in ("odd", "sf0.01"):
        base = _base(folder)
        doc = json.loads(market.market_overview_json(spark, base).first().payload)
        assert set(doc) == {"timestamp", "summary", "gainers", "losers", "active"}
        summary = market.market_summary(spark, base).first().asDict()
        assert set(doc["summary"]) == set(summary)
        for k, v in summary.items():
            got = doc["summary"][k]
            assert (got is None and v is None) or abs(float(got) - float(v)) < 1e-9
        for key, job in (("gainers", market.top_gainers), ("losers", market.top_losers),
                         ("active", market.most_active)):
            want = [(r.symbol, r.name, None if r.price is None else float(r.price),
                     None if r.change_pct is None else float(r.change_pct), r.volume)
                    for r in job(spark, base).orderBy("rank").collect()]
            got = [(d["symbol"], d["name"], d["price"], d["change_pct"], d["volume"])
                   for d in doc[key]]
            assert got == want
