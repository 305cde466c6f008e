"""Compaction keeps every row as it is, and only touches dates that have changed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickspark.sources import compaction


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_each_file_is_sorted_by_a_task_of_its_own(spark):
    days = [dt.date(2025, 2, 3) + dt.timedelta(days=d) for d in range(12)]
    rows = spark.range(2400).selectExpr("id AS seq", "concat('S', id % 97) AS symbol", "timestamp'2025-02-03' AS time",
                                        "date'2025-02-03' + CAST(id % 12 AS INT) AS trading_date")
    placed = compaction.one_file_each(rows, {day: 3 if day == days[5] else 1 for day in days[:11]})
    tasks = placed.groupBy(F.spark_partition_id()).agg(F.collect_set("trading_date"), F.count("*")).collect()
    assert len(tasks) == 13 and all(len(dates) == 1 for _, dates, _ in tasks)
    assert sum(n for *_, n in tasks) == 2200


def test_files_are_counted_in_one_grouping_by_date(spark, tmp_path):
    path = str(tmp_path / "ticks")
    for rows in (5, 3000):
        spark.range(rows, numPartitions=2).selectExpr("id", "date'2025-02-03' + CAST(id % 2 AS INT) AS trading_date") \
            .write.mode("append").partitionBy("trading_date").parquet(path)
    found = compaction.files_by_date(spark.read.parquet(path))
    for r in found.collect():
        stats = [os.stat(f) for f in files(f"{path}/trading_date={r.trading_date}")]
        times = [s.st_mtime_ns // 10**6 for s in stats]
        assert (r.files, r.bytes) == (len(stats), sum(s.st_size for s in stats))
        assert [round(t.timestamp() * 1000) for t in (r.oldest, r.newest)] == [min(times), max(times)]
    assert sum(r.rows for r in found.collect()) == 3005
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "file_path" not in plan and plan.count("HashAggregate") == 2
