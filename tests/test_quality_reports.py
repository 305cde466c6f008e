"""Feed-quality reports checked against brute-force counts over their inputs."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tickspark.operators import cleaning as C
from tickspark.plans import series
from tickspark.plans.market import ticks
from tickspark.session import EXCHANGE_TZ


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_anomaly_summary_counts_each_flag(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    flagged = C.flag_anomalies(ticks(spark, base)).toPandas()
    got = series.flag_anomalies_summary(spark, base).toPandas()
    # The session zone is UTC, so collected times are UTC wall-clock values.
    flagged["trading_date"] = (pd.to_datetime(flagged["time"]).dt.tz_localize("UTC")
                               .dt.tz_convert(EXCHANGE_TZ).dt.date)
    expected = {}
    for row in flagged.itertuples():
        key = (row.symbol, row.trading_date)
        acc = expected.setdefault(key, {"ticks": 0, "anomalous": 0, **{f: 0 for f in C.ANOMALY_FLAGS}})
        acc["ticks"] += 1
        acc["anomalous"] += int(bool(row.anomalous))
        for f in row.flags:
            acc[f] += 1
    assert len(got) == len(expected)
    for row in got.to_dict("records"):
        want = expected[(row["symbol"], row["trading_date"])]
        assert {k: int(row[k]) for k in want} == want
