"""The live path: arrival order, repeats and restarts leave the same ticks, rejects and snapshot."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickspark.__main__ import main
from tickspark.schemas import BOARD_PAGES
from tickspark.streaming import jobs as S

PREDICTIONS = "symbol string, trading_date date, prediction_time timestamp, predicted_close decimal(12,4), " \
              "ensemble_pred decimal(12,4), signal string"


def page(*rows):
    """A made-up board page; each row is its symbol cell and latest price."""
    body = "".join(f"<tr id='{s.strip()}' title='{s} Ltd'><td>{s}</td><td>1.00</td><td>{p}</td><td>0</td><td>▲ 1.00%</td>"
                   "<td>1</td><td>1</td><td>1.5k</td><td>1</td><td>10:00:00</td></tr>" for s, p in rows)
    return f"<table id='board_table'><tbody>{body}<tr><td>short row</td></tr></tbody></table>"


AT = dt.datetime(2025, 3, 3, 9)
PAGES = [(1, AT, page(("AAA", "1.00"), ("BBB", "5.00"))),
         (2, AT + dt.timedelta(hours=1), page((" aaa ", "2.00"), ("BBB", "-"))),
         (3, AT + dt.timedelta(hours=1), page(("AAA", "3.00"), ("AAA", "4.00"))),
         (4, AT + dt.timedelta(days=1), "<p>maintenance</p>"), (5, AT + dt.timedelta(days=1), ""),
         (6, AT - dt.timedelta(days=9), page(("CCC", "9.00"), ("AAA", "8.00"), ("", "7.00")))]


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    day = dt.date(2025, 2, 26)
    rows = [("AAA", day, AT, Decimal("1.1"), None, "BUY"), ("AAA", day - dt.timedelta(1), AT, Decimal("9"), None, "SELL"),
            ("BBB", dt.date(2025, 2, 23), AT, Decimal("5.5"), None, "BUY"), ("CCC", day, AT, Decimal("0"), Decimal("9.9"), "HOLD")]
    path = str(tmp_path_factory.mktemp("known") / "predictions")
    spark.createDataFrame(rows, PREDICTIONS).write.parquet(path)
    return path


def test_saved_html_files(spark, known, tmp_path):
    folder, out = tmp_path / "saved", str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.html").write_text(page(("AAA", "1.00")), encoding="utf-8")
    (folder / "b.html").write_bytes(b"\xff\xfe\x00 no page")
    (folder / "c.html").write_bytes(b"")  # left out by the scan
    command = ["live", "--pages", str(folder), "--html", "--predictions", known, "--out", out, "--once"]
    assert main(command) == 0
    (folder / "d.html").write_text(page(("BBB", "6.00")), encoding="utf-8")
    assert main(command) == 0
    assert sorted((r.symbol, r.latest_price) for r in spark.read.parquet(f"{out}/ticks").collect()) == [
        ("AAA", Decimal("1")), ("BBB", Decimal("6"))]
    assert spark.read.parquet(f"{out}/rejected_pages").count() == 1
    assert main(["store", "saved-pages", "--tables", str(folder), "--out", out]) == 0
    assert spark.read.parquet(f"{out}/ticks").count() == 2
    assert os.path.isdir(f"{out}/checkpoint")


def test_prediction_for_each_day_equals_that_days_fresh_ones(spark, sf01):
    from tickspark.operators import predictions as P
    known = spark.read.parquet(f"{sf01}/predictions.parquet")
    days = [dt.date(2025, 4, 1) + dt.timedelta(d) for d in range(0, 60, 7)]
    asked = known.select("symbol").distinct().withColumn("today", F.explode(F.array(*[F.lit(d) for d in days])))
    got = P.with_fresh_prediction(asked, known, "symbol", "today").filter("prediction IS NOT NULL")
    expected = [(r.symbol, day, r.price, r.signal) for day in days
                for r in P.fresh_predictions(known, day).filter("price IS NOT NULL").collect()]
    assert sorted(map(tuple, got.select("symbol", "today", "prediction", "signal").collect()), key=str) == sorted(expected, key=str)


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, tmp_path, monkeypatch):
    tasks = []
    monkeypatch.setattr(S, "store_board", lambda parsed, root: tasks.append(parsed.rdd.getNumPartitions()))
    spark.createDataFrame(PAGES, BOARD_PAGES).coalesce(1).write.parquet(str(tmp_path / "in/0"))
    S.ingest_stream(S.read_page_stream(spark, str(tmp_path / "in/*")), str(tmp_path), str(tmp_path / "checkpoint"),
                    available_now=True).awaitTermination()
    assert tasks and min(tasks) >= spark.sparkContext.defaultParallelism
