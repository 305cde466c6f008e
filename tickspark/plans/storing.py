"""Jobs that keep tables: each reads the tables under ``base`` and stores its result under ``out``.

All can be run again on the same input without adding or changing a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import cleaning as C
from tickspark.operators import predictions as P
from tickspark.operators.forecast import jobs as J
from tickspark.plans import forecasting
from tickspark.plans.ingest import tick_history
from tickspark.plans.predictions import published_rows
from tickspark.plans.series import split_windows
from tickspark.session import materialize
from tickspark.sources import board as B
from tickspark.sources import exports as X
from tickspark.sources import history as H
from tickspark.sources import sinks
from tickspark.sources.compaction import compact
from tickspark.sources.store import append_new, started_table, store_board
from tickspark.sources.tables import read_table


def _store_rejects(pages: DataFrame, out: str) -> DataFrame:
    parsed = B.sort_out_pages(pages).persist()
    store_board(parsed, out)
    return parsed


def board_pages(spark: SparkSession, base: str, out: str) -> None:
    """Append the rows of all captured pages to the tick table and record rejected pages and rows."""
    _store_rejects(read_table(spark, base, "board_pages"), out).unpersist()


def saved_pages(spark: SparkSession, base: str, out: str) -> None:
    """The same for pages saved as HTML files in the folder ``base``."""
    _store_rejects(B.read_board_pages(spark, base), out).unpersist()


def backfill(spark: SparkSession, base: str, out: str) -> None:
    """Add exported ticks that aren't stored yet to the tick table, which starts as a copy of ``ticks``."""
    table = started_table(spark, base, "ticks", f"{out}/ticks")
    good, bad = X.load_tick_export(read_table(spark, base, "tick_exports"))
    missing = sinks.tick_rows(X.backfill_ticks(good, table)).persist()
    append_new(missing, f"{out}/ticks", ["symbol", "time"])
    bad.write.mode("overwrite").parquet(f"{out}/rejected_exports")
    missing.unpersist()


def history(spark: SparkSession, base: str, out: str) -> None:
    """Store one tick history from all sources, a log of every price conflict, and what could not be read."""
    rows, prices = tick_history(spark, base).persist(), [f"{s}_price" for s in H.SOURCES]
    sinks.overwrite_partitions(rows.drop(*prices), f"{out}/history")
    sinks.overwrite_partitions(rows.filter("conflict").select(
        "symbol", "time", "trading_date", "source", *prices), f"{out}/conflicts")
    rows.unpersist()
    parsed = B.sort_out_pages(read_table(spark, base, "board_pages")).filter("reject_reason IS NOT NULL")
    parsed.select("page_id", "row_pos", "reject_reason", "cells").write.mode("overwrite").parquet(
        f"{out}/rejected_pages")
    _, bad = X.load_tick_export(read_table(spark, base, "tick_exports"))
    bad.write.mode("overwrite").parquet(f"{out}/rejected_exports")


def checked_ticks(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Split stored ticks into valid rows and rejects with reasons; returns how many there are of each."""
    return sinks.write_checked(C.check_ticks(read_table(spark, base, "ticks")), f"{out}/checked_ticks")


def checked_predictions(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Split stored predictions into valid rows and rejects with reasons; returns how many there are of each."""
    return sinks.write_checked(C.check_predictions(read_table(spark, base, "predictions")),
                               f"{out}/checked_predictions")


def predictions(spark: SparkSession, base: str, out: str) -> None:
    """Upsert the blended forecast runs into the prediction table, which starts as a copy of ``predictions``.

    Only the dates of the runs are written.
    """
    table = started_table(spark, base, "predictions", f"{out}/predictions")
    incoming = materialize(published_rows(spark, base))
    sinks.write_upsert(P.upsert_predictions(table, incoming), P.touched_dates(incoming), f"{out}/predictions")


def _store_models(fitted: DataFrame, out: str) -> None:
    """Append fitted models, unless the newest stored one of a symbol and kind is the same."""
    path, fitted = f"{out}/models", materialize(fitted)
    stored = sinks.read_if_stored(fitted.sparkSession, path)
    if stored is not None:
        same = sinks.newest_models(stored).select("symbol", "model", F.xxhash64("config", "weights").alias("same"))
        fitted = fitted.withColumn("same", F.xxhash64("config", "weights")).join(
            same, ["symbol", "model", "same"], "left_anti")
    sinks.save_models(fitted, path)


def additive_models(spark: SparkSession, base: str, out: str) -> None:
    """Fit and store an additive model for every symbol."""
    _store_models(J.fit_additive_model(forecasting.additive_training_rows(spark, base)), out)


def intraday_models(spark: SparkSession, base: str, out: str, **settings) -> None:
    """Fit and store an intraday network for every symbol; a stopped fit goes on from its last stored epoch."""
    _store_models(J.fit_intraday_network(split_windows(spark, base), progress=f"{out}/progress", **settings), out)


def compact_ticks(spark: SparkSession, base: str, out: str) -> None:
    """Copy the tick table in the folder ``base/ticks``, loaded in many small files, to few large ones."""
    compact(spark, f"{base}/ticks", f"{out}/compact_ticks")


JOBS = {
    "pages": board_pages,
    "saved-pages": saved_pages,
    "backfill": backfill,
    "history": history,
    "check-ticks": checked_ticks,
    "check-predictions": checked_predictions,
    "predictions": predictions,
    "additive-models": additive_models,
    "intraday-models": intraday_models,
    "catch-up": forecasting.run_catch_up,
    "walk-forward": forecasting.run_walk_forward,
    "compact-ticks": compact_ticks,
    "refresh-models": forecasting.run_refresh,
}
