"""Growing tables that can be appended to again and again without a row getting in twice.

A table is Parquet, partitioned by ``trading_date``.  An append looks up the
keys that the touched dates hold already, so a repeated load, a page delivered
twice or a run that stopped halfway leaves the same rows as a single clean run.
One writer at a time is assumed for each table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.board import TYPED_COLUMNS
from tickspark.sources.sinks import append_ticks, read_if_stored
from tickspark.sources.tables import read_table

PAGE_REJECTS = ["page_id", "captured_at", "reject_reason", "trading_date"]
ROW_REJECTS = ["page_id", "row_pos", "captured_at", "reject_reason", "cells", "trading_date"]


def append_new(rows: DataFrame, path: str, key: Sequence[str], order: Sequence[str] = ("symbol", "time")) -> None:
    """Append the rows whose key isn't stored yet on their ``trading_date``; files are sorted by ``order``.

    Keys must be the same on the same date and never NULL.  ``rows`` is read
    twice; only the touched dates of the table are.  Their list goes through
    the driver: it has one entry for each calendar day.
    """
    dates = [r[0] for r in rows.select("trading_date").distinct().collect()]
    if not dates:
        return
    stored = read_if_stored(rows.sparkSession, path)
    if stored is not None:
        held = stored.filter(F.col("trading_date").isin(dates)).select(*key)
        rows = rows.join(held, list(key), "left_anti").select(*rows.columns)
    append_ticks(rows, path, order)


def store_board(parsed: DataFrame, root: str) -> None:
    """Store pages taken apart by ``board.sort_out_pages``: ``ticks``, ``rejected_pages`` and ``rejected_rows``.

    A page id seen before adds nothing, whether it comes again in the same
    call or later.
    """
    rows = parsed.filter("reject_reason IS NULL").dropDuplicates(["page_id", "row_pos"])
    append_new(rows.select(*TYPED_COLUMNS), f"{root}/ticks", ["page_id", "row_pos"])
    rejected = parsed.filter("reject_reason IS NOT NULL").withColumnRenamed("time", "captured_at")
    pages = rejected.filter("row_pos IS NULL").dropDuplicates(["page_id"])
    append_new(pages.select(*PAGE_REJECTS), f"{root}/rejected_pages", ["page_id"], ["page_id"])
    cells = rejected.filter("row_pos IS NOT NULL").dropDuplicates(["page_id", "row_pos"])
    append_new(cells.select(*ROW_REJECTS), f"{root}/rejected_rows", ["page_id", "row_pos"], ["page_id", "row_pos"])


def started_table(spark: SparkSession, base: str, name: str, path: str) -> DataFrame:
    """The table at ``path``; it starts as a copy of table ``name`` under ``base``."""
    if read_if_stored(spark, path) is None:
        append_ticks(read_table(spark, base, name), path, ["symbol"])
    return spark.read.parquet(path)
