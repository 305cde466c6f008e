"""Serving queries over the tick table: latest quotes, movers, breadth, history.

``latest_quotes`` reduces the tick table to one row per symbol with a grouped
``max_by`` (partially aggregated before the shuffle, so a busy symbol costs no
more than a quiet one); every board query then works on that small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import local_date, market_status
from tickspark.operators.bars import ticks_since
from tickspark.operators.sequential import ordered_position, time_bucket, time_seq_key
from tickspark.schemas import TICK_COLUMNS
from tickspark.session import EXCHANGE_TZ

MOVER_COLUMNS = ["symbol", "name", "price", "change_pct", "volume"]
# Tick columns with the key first, as quote queries return them.
QUOTE_COLUMNS = ["symbol"] + [c for c in TICK_COLUMNS if c != "symbol"]


def _newest(df: DataFrame, key: list[str]) -> DataFrame:
    """The row with the greatest ``(time, seq)`` per ``key``.

    The newest ordering key per group comes from a hash aggregation that reads
    only the key columns; the rows are then picked by an equi-join on it.
    The per-group table has one row per key, so adaptive execution broadcasts
    it when its measured size is small and falls back to a shuffle join when
    it is not.  ``(time, seq)`` is unique, so exactly one row survives.
    """
    keyed = df.withColumn("_k", time_seq_key())
    newest = keyed.groupBy(*key).agg(F.max("_k").alias("_k"))
    return keyed.join(newest, [*key, "_k"], "left_semi").drop("_k")


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Newest whole tick row per symbol by ``(time, seq)``, however old; NULL prices kept."""
    return _newest(ticks.select(*QUOTE_COLUMNS), ["symbol"])


def normalise_symbol(symbol: str) -> str:
    return symbol.strip().upper()


def symbol_quote(ticks: DataFrame, symbol: str) -> DataFrame:
    """Newest tick of one symbol (trimmed, upper-cased); no row if unknown."""
    one = ticks.filter(F.col("symbol") == normalise_symbol(symbol))
    return _newest(one.select(*QUOTE_COLUMNS), ["symbol"])


def symbol_history(ticks: DataFrame, symbol: str, as_of, days: int = 7,
                   tz: str = EXCHANGE_TZ) -> DataFrame:
    """All ticks of one symbol from ``as_of - days`` on, oldest first, with 1-based ``ord``."""
    one = ticks_since(ticks.filter(F.col("symbol") == normalise_symbol(symbol)), as_of, days)
    return (ordered_position(one, ["symbol"], ["time", "seq"], time_bucket(), name="ord")
            .orderBy("ord"))


def market_summary(latest: DataFrame) -> DataFrame:
    """Breadth over the newest quote per symbol: gainers, losers, unchanged, volume, mean change."""
    d = F.col("change_direction")
    return latest.agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(d == "UP").alias("gainers"),
        F.count_if(d == "DOWN").alias("losers"),
        F.count_if(d == "NEUTRAL").alias("unchanged"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.avg(F.col("change_pct").cast("double")).alias("avg_change_pct"))


def _top(latest: DataFrame, sort_col, n: int) -> DataFrame:
    order = [sort_col, F.asc("symbol")]
    rows = (latest.select("symbol", "name", F.col("latest_price").alias("price"), "change_pct",
                          "volume")
            .orderBy(*order).limit(n))
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *MOVER_COLUMNS)


def top_gainers(latest: DataFrame, n: int = 5) -> DataFrame:
    """Largest stored ``change_pct`` first (falls are often stored unsigned and rank as stored)."""
    return _top(latest, F.desc_nulls_last("change_pct"), n)


def top_losers(latest: DataFrame, n: int = 5) -> DataFrame:
    """Smallest stored ``change_pct`` first."""
    return _top(latest, F.asc_nulls_last("change_pct"), n)


def most_active(latest: DataFrame, n: int = 5) -> DataFrame:
    """Largest volume first."""
    return _top(latest, F.desc_nulls_last("volume"), n)


def market_overview_json(latest: DataFrame, as_of, n: int = 5) -> DataFrame:
    """One row whose ``payload`` is the served snapshot as JSON.

    ``{"timestamp", "summary", "gainers", "losers", "active"}``; each list holds
    ``{symbol, name, price, change_pct, volume}`` in rank order, NULLs as null.
    The three top-n lists and the summary are stacked (at most ``3n + 1``
    rows) and folded into one row by a single aggregation.
    """
    stamp = _stamp(as_of)
    item_type = "struct<symbol:string,name:string,price:decimal(12,4),change_pct:decimal(10,4),volume:bigint>"
    summary = market_summary(latest)
    stacked = summary.select(F.lit("summary").alias("kind"), F.lit(0).alias("rank"),
                             F.struct("*").alias("summary"),
                             F.lit(None).cast(item_type).alias("item"))
    for kind, top in (("gainers", top_gainers(latest, n)), ("losers", top_losers(latest, n)),
                      ("active", most_active(latest, n))):
        stacked = stacked.unionByName(top.select(
            F.lit(kind).alias("kind"), "rank",
            F.lit(None).cast(summary.schema.simpleString()).alias("summary"),
            F.struct(*MOVER_COLUMNS).alias("item")))

    def listed(kind):
        ranked = F.sort_array(F.collect_list(
            F.when(F.col("kind") == kind, F.struct("rank", "item"))))
        return F.transform(ranked, lambda x: x["item"]).alias(kind)

    folded = stacked.agg(F.max_by("summary", F.col("kind") == "summary").alias("summary"),
                         listed("gainers"), listed("losers"), listed("active"))
    payload = F.to_json(
        F.struct(F.lit(stamp).alias("timestamp"), "summary", "gainers", "losers", "active"),
        {"ignoreNullFields": "false"})
    return folded.select(payload.alias("payload"))


def _stamp(as_of) -> str:
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    return str(as_of)


# Instants keep their microseconds; the session zone is UTC, so they end in "Z".
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_records(df: DataFrame) -> DataFrame:
    """One ``record`` column: each row as a JSON object, NULLs written as null.

    Computed row by row on the executors, so it serves results of any size
    (for example written out as JSON lines).
    """
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record"))


def market_session_labels(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Each tick's exchange-local date and market status (pre-open, open, closed)."""
    return ticks.select("seq", local_date("time", tz).alias("local_date"),
                        market_status("time", tz).alias("status"))
