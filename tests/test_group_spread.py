"""Grouped Python work lands in separate tasks, not in one coalesced partition."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tickspark.session import balance_groups, spread_groups

SCHEMA = "symbol string, rows long, task int"


def _task_of(pdf: pd.DataFrame) -> pd.DataFrame:
    from pyspark import TaskContext
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "rows": [len(pdf)],
                         "task": [TaskContext.get().partitionId()]})


def _per_symbol(spark):
    # Twelve equal groups, already hash-partitioned on the key by an aggregation,
    # as the per-symbol training windows are before a fit.
    raw = spark.range(12 * 50).select((F.col("id") % 12).cast("string").alias("symbol"), "id")
    return (raw.groupBy("symbol").agg(F.collect_list("id").alias("ids"))
            .select("symbol", F.explode("ids").alias("id")))


def test_balance_groups_gives_each_group_its_own_task(spark):
    out = (balance_groups(_per_symbol(spark), "symbol").groupBy("symbol")
           .applyInPandas(_task_of, SCHEMA).collect())
    assert sorted(r.symbol for r in out) == sorted(str(i) for i in range(12))
    assert all(r.rows == 50 for r in out)
    # Range bounds from the rows give every task whole groups of about equal size:
    # no task holds more than its share while another idles.
    tasks = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    per_task = Counter(r.task for r in out)
    assert len(per_task) == min(12, tasks)
    assert max(per_task.values()) == -(-12 // tasks)


def test_spread_groups_keeps_cogroup_sides_together(spark):
    left = spread_groups(_per_symbol(spark), "symbol").groupBy("symbol")
    right = spread_groups(spark.range(12).select(F.col("id").cast("string").alias("symbol"),
                                                 F.lit(1).alias("one")), "symbol").groupBy("symbol")

    def both(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"symbol": [rpdf["symbol"].iloc[0]], "left": [len(lpdf)],
                             "right": [len(rpdf)]})

    out = left.cogroup(right).applyInPandas(both, "symbol string, left long, right long").collect()
    assert sorted((r.symbol, r.left, r.right) for r in out) == sorted(
        (str(i), 50, 1) for i in range(12))
