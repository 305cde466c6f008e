"""The command-line entry lists every job and writes a job's result."""

from __future__ import annotations

import os

from tickspark.__main__ import main
from tickspark.plans import market


def test_run_writes_the_job_result(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "bars")
    assert main(["run", "daily_bars", "--tables", base, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = market.daily_bars(spark, base)
    assert sorted(written.collect(), key=str) == sorted(expected.collect(), key=str)


def test_forecast_runs_for_another_date_and_one_symbol(spark, tmp_path):
    base, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "forecasts")
    assert main(["forecast", "--tables", base, "--out", out, "--date", "2025-05-02", "--symbol", "mvx",
                 "--top", "5"]) == 0
    status = spark.read.parquet(f"{out}/run_status").collect()
    assert [(r.symbol, r.status) for r in status] == [("MVX", "ok")]
    stored = spark.read.parquet(f"{out}/predictions")
    assert stored.filter("symbol = 'MVX' and trading_date = date'2025-05-02'").count() == 1
