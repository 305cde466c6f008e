"""Stopped intraday fits, bounds of window positions, exact percentiles and walk-forward errors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickspark.operators import profile, windows
from tickspark.operators.forecast import replay


def test_bounds_of_each_position_come_from_training_windows(spark):
    rows = [("A", [1.0, 5.0], 9.0, "train"), ("A", [3.0, 5.0], 7.0, "train"), ("A", [5.0, 6.0], 11.0, "test")]
    done = windows.minmax_by_position(spark.createDataFrame(rows, "symbol string, x array<double>, y double, split string"), 2)
    test = done.filter("split = 'test'").first()
    assert (test.lo, test.hi, test.xs, test.ys) == ([1.0, 5.0, 7.0], [3.0, 5.0, 9.0], [2.0, 1.0], 2.0)


def test_percentiles_equal_numpy(spark):
    rnd, shares = random.Random(2), [0.0, 0.5, 0.95, 0.99, 1.0]
    for n in (1, 2, 501):
        values = [rnd.choice([1.5, round(rnd.expovariate(0.2), 2)]) for _ in range(n)]
        got = profile.exact_percentiles(spark.createDataFrame([(v,) for v in [*values, None]], "v double"), "v", shares)
        assert list(got.first()) == pytest.approx(list(np.percentile(values, [100 * s for s in shares])))


def test_walk_forward_errors_beside_the_naive_ones(spark):
    rows = [("A", "rnn", 10.0, 9.0, 8.0), ("A", "rnn", 12.0, 15.0, 10.0), ("A", "rnn", 1.0, None, 1.0)]
    got = replay.walk_forward_report(spark.createDataFrame(
        rows, "symbol string, model string, actual double, predicted double, naive double")).first()
    assert tuple(got) == ("A", "rnn", 2, pytest.approx(5 ** 0.5), 2.0, 2.0, 2.0)
