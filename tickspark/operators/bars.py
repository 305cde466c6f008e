"""Daily bars and the per-symbol facts derived from them.

A bar is one symbol on one exchange-local date.  Bars come from a grouped
aggregation with partial (map-side) aggregation, so a busy symbol is reduced
on every input partition before the shuffle.  Everything downstream of bars
works on at most one row per symbol and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import local_date, next_weekday
from tickspark.operators.sequential import time_seq_key
from tickspark.session import EXCHANGE_TZ

BAR_COLUMNS = ["symbol", "trading_date", "close_price", "daily_high", "daily_low",
               "daily_volume", "ticks"]


def instant(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def ticks_since(ticks: DataFrame, as_of, days: int) -> DataFrame:
    """Ticks with ``time >= as_of - days``, with a matching ``trading_date`` bound for pruning."""
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(days))
    # Local dates are at most a day behind the UTC date in any zone, so this
    # bound keeps every qualifying row while letting the scan skip old files.
    return (ticks.filter(F.col("trading_date") >= F.date_sub(F.to_date(cutoff), 1))
            .filter(F.col("time") >= cutoff))


def daily_bars(ticks: DataFrame, as_of, days_back: int = 90, symbol: str | None = None,
               tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange-local date: close, high, low, summed volume and tick count.

    ``close_price`` is the price of the last tick by ``(time, seq)``, even when
    that price is NULL.  Volumes are summed over all snapshots, repeated loads
    included.  ``as_of`` is an instant, so the first day may be partial.
    """
    src = ticks_since(ticks, as_of, days_back)
    if symbol is not None:
        src = src.filter(F.col("symbol") == symbol.strip().upper())
    return (src.select("symbol", "time", "seq", "latest_price", "high", "low", "volume")
            .withColumn("trading_date", local_date("time", tz))
            .groupBy("symbol", "trading_date")
            .agg(F.max_by("latest_price", time_seq_key()).alias("close_price"),
                 F.max("high").alias("daily_high"),
                 F.min("low").alias("daily_low"),
                 F.sum("volume").cast("bigint").alias("daily_volume"),
                 F.count(F.lit(1)).alias("ticks")))


def closes(bars: DataFrame) -> DataFrame:
    """Bars with a non-NULL close (the series that models see)."""
    return bars.filter(F.col("close_price").isNotNull())


def eligible_symbols(bars: DataFrame, min_days: int = 45) -> DataFrame:
    """Symbols with at least ``min_days`` bars; bars with a NULL close count."""
    return (bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("days"))
            .filter(F.col("days") >= min_days))


def top_by_last_volume(bars: DataFrame, n: int = 10) -> DataFrame:
    """Symbols ranked by the volume of their latest bar with a non-NULL volume."""
    last = (bars.filter(F.col("daily_volume").isNotNull())
            .groupBy("symbol")
            .agg(F.max_by("daily_volume", "trading_date").alias("last_volume"),
                 F.max("trading_date").alias("last_date")))
    top = last.orderBy(F.desc("last_volume"), F.asc("symbol")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("last_volume"), F.asc("symbol"))).alias("rank"),
        "symbol", "last_volume", "last_date")


def current_price(bars: DataFrame) -> DataFrame:
    """Per symbol, the close of its latest bar with a close, and that date."""
    return (closes(bars).groupBy("symbol")
            .agg(F.max("trading_date").alias("trading_date"),
                 F.max_by("close_price", "trading_date").alias("price")))


def next_trading_day(bars: DataFrame) -> DataFrame:
    """Per symbol: its last close date and the next weekday after it (holidays not skipped)."""
    last = closes(bars).groupBy("symbol").agg(F.max("trading_date").alias("last_date"))
    return last.withColumn("target_date", next_weekday("last_date"))


def daily_averages(ticks: DataFrame, as_of, days: int = 30, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and local day in ``[as_of - days, as_of)``: mean price, mean volume, tick count."""
    src = ticks_since(ticks, as_of, days).filter(F.col("time") < instant(as_of))
    return (src.select("symbol", "time", "latest_price", "volume")
            .withColumn("trading_date", local_date("time", tz))
            .groupBy("symbol", "trading_date")
            .agg(F.avg(F.col("latest_price").cast("double")).alias("avg_price"),
                 F.avg(F.col("volume").cast("double")).alias("avg_volume"),
                 F.count(F.lit(1)).alias("ticks")))


def missing_trading_days(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per symbol, weekdays between its first and last bar that are not holidays and lack a bar."""
    span = bars.groupBy("symbol").agg(F.min("trading_date").alias("first"),
                                      F.max("trading_date").alias("last"))
    days = (span.select("symbol", F.explode(F.sequence("first", "last")).alias("trading_date"))
            .filter(F.weekday("trading_date") < 5))
    hol = holidays.select(F.col("holiday_date").alias("trading_date")).distinct()
    return (days.join(hol, "trading_date", "left_anti")
            .join(bars.select("symbol", "trading_date"), ["symbol", "trading_date"], "left_anti")
            .select("symbol", "trading_date"))
