"""Price candles that can be put together from parts, in any order and more than once.

A part sums up ticks of one symbol and interval by minima and maxima alone.
Merging the same part twice, or a late one, gives what all ticks together
would have given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import local_date
from tickspark.session import EXCHANGE_TZ

INTERVAL_SECONDS = 300
KEY = ["symbol", "interval_start"]
PARTS = {"first": F.min, "last": F.max, "high": F.max, "low": F.min, "day_volume": F.max}


def candle_parts(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One part for each symbol and interval with a tick, priced or not; ``trading_date`` is its local day."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("time") / INTERVAL_SECONDS) * INTERVAL_SECONDS)
    priced = F.when(F.col("latest_price").isNotNull(), F.struct("time", "seq", "latest_price"))
    rows = ticks.select("symbol", start.alias("interval_start"), priced.alias("first"), priced.alias("last"),
                        F.col("latest_price").alias("high"), F.col("latest_price").alias("low"),
                        F.col("volume").alias("day_volume"))
    return merge_parts(rows).withColumn("trading_date", local_date("interval_start", tz))


def merge_parts(parts: DataFrame, *key: str) -> DataFrame:
    """A single part for each symbol and interval."""
    return parts.groupBy(*KEY, *key).agg(*[how(c).alias(c) for c, how in PARTS.items()])


def candles(parts: DataFrame) -> DataFrame:
    """Candles of all intervals with a price, from whole days of merged parts.

    Tick volumes are running totals of the day, so the volume traded in an
    interval is what it adds to the largest total before it.
    """
    day = Window.partitionBy("symbol", "trading_date").orderBy("interval_start")
    total = lambda end: F.greatest(F.max("day_volume").over(day.rowsBetween(Window.unboundedPreceding, end)), F.lit(0))
    return (parts.withColumn("volume", (total(0) - total(-1)).cast("bigint")).filter("first IS NOT NULL")
            .select(*KEY, F.col("first.latest_price").alias("open"), "high", "low",
                    F.col("last.latest_price").alias("close"), "volume"))
