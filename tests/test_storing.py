"""Jobs that keep tables: every output is read back, and a second run adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickspark.__main__ import main
from tickspark.plans import forecasting, predictions, series, storing


@pytest.fixture(scope="module")
def base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def rows(df, *without):
    return sorted(map(tuple, df.drop(*without).collect()), key=str)


def twice(spark, job, base, out):
    """Run a job two times and return its tables after each."""
    seen = []
    for _ in range(2):
        assert main(["store", job, "--tables", base, "--out", out]) == 0
        seen.append({name: rows(spark.read.parquet(f"{out}/{name}")) for name in sorted(os.listdir(out))})
    assert seen[0] == seen[1]
    return seen[0]


@pytest.mark.parametrize("job,check,table", [("check-ticks", series.validate_ticks, "ticks"),
                                             ("check-predictions", series.validate_predictions, "predictions")])
def test_checked_rows_are_split_and_counted(spark, base, tmp_path, job, check, table):
    out = str(tmp_path)
    counts = storing.JOBS[job](spark, base, out)
    stored = spark.read.parquet(f"{out}/checked_{table}").withColumn("valid", F.col("valid").cast("boolean"))
    verdicts, whole = check(spark, base), spark.read.parquet(f"{base}/{table}.parquet")
    assert counts == {"rows": whole.count(), "valid": verdicts.filter("valid").count(),
                      "rejects": verdicts.filter("not valid").count()}
    assert rows(stored.select(*verdicts.columns)) == rows(verdicts)
    assert rows(stored.select(*whole.columns)) == rows(whole)


def test_predictions_write_only_touched_dates(spark, base, tmp_path):
    out = str(tmp_path)
    twice(spark, "predictions", base, out)
    expected = predictions.publish_predictions(spark, base)
    assert rows(spark.read.parquet(f"{out}/predictions").select(*expected.columns)) == rows(expected)


def test_additive_models_are_stored_once(spark, tmp_path):
    base, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    twice(spark, "additive-models", base, out)
    models = spark.read.parquet(f"{out}/models")
    assert models.filter("config IS NULL OR trained_at IS NULL").count() == 0
    assert rows(models.select("symbol", "weights")) == rows(forecasting.fit_additive(spark, base).select("symbol", "weights"))
