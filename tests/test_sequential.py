"""Bucketed ordered helpers equal a plain per-key ordering computed in Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickspark.operators.sequential import (
    last_non_null, ordered_position, previous_value, time_bucket, trailing_arrays,
)

ORDER = ["time", "seq"]


def _rows():
    start = dt.datetime(2025, 3, 3, 20, 58)
    out, seq = [], 0
    for sym, n in (("AAA", 40), ("BBB", 9), ("CCC", 1)):
        for i in range(n):
            seq += 1
            # Every third row repeats the previous time (a tie broken by seq);
            # steps of 7 minutes cross hour and day edges.
            t = start + dt.timedelta(minutes=7 * (i - (i % 3 == 2)))
            value = None if i % 4 == 1 else float(100 + (i * 37) % 11)
            out.append((seq, sym, t, value))
    return out


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "seq long, symbol string, time timestamp, v double")


def _expected():
    by_key = {}
    for r in sorted(_rows(), key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    pos, prev, filled = {}, {}, {}
    for rows in by_key.values():
        last = None
        for i, r in enumerate(rows):
            pos[r[0]] = i + 1
            prev[r[0]] = rows[i - 1][3] if i else None
            last = r[3] if r[3] is not None else last
            filled[r[0]] = last
    return pos, prev, filled, by_key


@pytest.mark.parametrize("bucket", ["hour", "day", "minute"])
def test_helpers_match_plain_ordering(frame, bucket):
    pos, prev, filled, _ = _expected()
    b = time_bucket("time", bucket)
    got_pos = {r.seq: r.pos for r in ordered_position(frame, ["symbol"], ORDER, b).collect()}
    got_prev = {r.seq: r.p for r in previous_value(frame, ["symbol"], ORDER, b, "v", "p").collect()}
    got_fill = {r.seq: r.f for r in last_non_null(frame, ["symbol"], ORDER, b, "v", "f").collect()}
    assert got_pos == pos
    assert got_prev == prev
    assert got_fill == filled


def test_trailing_arrays_cross_chunk_edges(frame):
    _, _, _, by_key = _expected()
    numbered = ordered_position(frame.fillna({"v": -1.0}), ["symbol"], ORDER, time_bucket())
    got = {r.seq: list(r.x) for r in
           trailing_arrays(numbered, ["symbol"], "pos", "v", 3, "x", chunk_rows=5).collect()}
    for rows in by_key.values():
        values = [-1.0 if r[3] is None else r[3] for r in rows]
        for i, r in enumerate(rows):
            assert got[r[0]] == values[max(0, i - 3):i]


def test_helpers_keep_the_input_columns(frame):
    out = previous_value(frame, ["symbol"], ORDER, time_bucket(), "v", "p")
    assert set(out.columns) == {"symbol", "seq", "time", "v", "p"}
    assert out.filter(F.col("symbol") == "CCC").first().p is None
