"""Tick cleaning: price-change reduction, repeats, recomputed changes, gaps, checks.

Order-dependent steps use :mod:`tickspark.operators.sequential`, which
partitions by ``(symbol, local date)`` so no symbol runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions import local_date
from tickspark.operators.sequential import (
    last_non_null, ordered_position, previous_value, time_bucket, time_seq_key,
    with_group_values,
)
from tickspark.schemas import PRICE, PRICE_COLUMNS, TICK_COLUMNS
from tickspark.session import EXCHANGE_TZ

ORDER = ["time", "seq"]


def drop_missing_prices(ticks: DataFrame) -> DataFrame:
    """Ticks that carry a latest price."""
    return ticks.filter(F.col("latest_price").isNotNull())


def drop_unchanged(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Reduce priced ticks to price changes.

    Per symbol in ``(time, seq)`` order keeps the first priced row and every
    row whose price differs from the row just before it (kept or not).  No
    reset across days: A, B, A keeps all three.
    """
    priced = (drop_missing_prices(ticks)
              .select("seq", "symbol", "time", F.col("latest_price").alias("price"))
              .withColumn("trading_date", local_date("time", tz)))
    with_prev = previous_value(priced, ["symbol"], ORDER, time_bucket(), "price", "_prev")
    return (with_prev.filter(F.col("_prev").isNull() | (F.col("price") != F.col("_prev")))
            .select("seq", "symbol", "time", "price", "trading_date"))


def reduction_report(ticks: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows before and after :func:`drop_unchanged`, rows removed and percentage removed."""
    stacked = (drop_missing_prices(ticks).select(F.lit(1).alias("_in"), F.lit(0).alias("_out"))
               .unionByName(changes.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))))
    return (stacked.agg(F.sum("_in").cast("bigint").alias("rows_in"),
                        F.sum("_out").cast("bigint").alias("rows_out"))
            .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
            .withColumn("removed_pct", F.try_divide(F.col("removed") * 100.0, F.col("rows_in"))))


def daily_last_price(changes: DataFrame) -> DataFrame:
    """Per symbol and UTC date of ``time``: the last price-change row's price and time."""
    return (changes.withColumn("date", F.to_date("time"))
            .groupBy("symbol", "date")
            .agg(F.max_by("price", time_seq_key()).alias("price"),
                 F.max("time").alias("time")))


def latest_session_change(changes: DataFrame) -> DataFrame:
    """For each symbol's own latest trading date: first and last price and % change."""
    per_day = (changes.groupBy("symbol", "trading_date")
               .agg(F.min_by("price", time_seq_key()).alias("first_price"),
                    F.max_by("price", time_seq_key()).alias("last_price")))
    latest = (per_day.groupBy("symbol")
              .agg(F.max_by(F.struct("trading_date", "first_price", "last_price"),
                            "trading_date").alias("r"))
              .select("symbol", "r.*"))
    first = F.col("first_price").cast("double")
    return latest.withColumn(
        "change_pct",
        F.when(first != 0, (F.col("last_price").cast("double") - first) / first * 100.0))


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Keep one row of each group of repeated loads (equal in every column but ``seq``).

    The smallest ``seq`` survives; NULLs compare equal.  A grouped aggregation,
    so each copy group is reduced before the shuffle.
    """
    others = [c for c in TICK_COLUMNS if c != "seq"]
    return (ticks.groupBy(*others).agg(F.min("seq").alias("seq"))
            .select(*TICK_COLUMNS))


def derive_changes(ticks: DataFrame) -> DataFrame:
    """Absolute change, signed % change and direction recomputed from the two prices."""
    diff = F.col("latest_price") - F.col("prev_close")
    prev = F.col("prev_close").cast("double")
    return ticks.select(
        "seq",
        diff.cast(PRICE).alias("change_abs"),
        F.when(prev != 0, diff.cast("double") / prev * 100.0).alias("change_pct"),
        F.when(diff > 0, F.lit("UP")).when(diff < 0, F.lit("DOWN"))
        .when(diff == 0, F.lit("NEUTRAL")).alias("direction"))


def fill_missing(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Forward-fill missing prices per symbol (across days) and zero-fill missing volumes."""
    src = (ticks.select("seq", "symbol", "time", "latest_price", "volume")
           .withColumn("_day", local_date("time", tz)))
    filled = last_non_null(src, ["symbol"], ORDER, time_bucket(), "latest_price", "price")
    return filled.select(
        "seq", "symbol", "price",
        F.coalesce(F.col("volume"), F.lit(0).cast("bigint")).alias("volume"),
        (F.col("latest_price").isNull() & F.col("price").isNotNull()).alias("filled"))


# Default thresholds for anomaly flags.
MAX_JUMP_PCT = 20.0          # price move between consecutive ticks of a symbol
CHANGE_TOLERANCE = 0.0001    # |change_abs - (latest - prev_close)| allowed


def flag_anomalies(ticks: DataFrame, max_jump_pct: float = MAX_JUMP_PCT,
                   tolerance: float = CHANGE_TOLERANCE) -> DataFrame:
    """Flag ticks that fail range, cross-field or price-jump checks.

    Range: non-positive price, negative volume.  Cross-field: high below low,
    latest price outside [low, high], stored change disagreeing with
    ``latest - prev_close``, direction disagreeing with the change's sign.
    Jump: a move of more than ``max_jump_pct`` % from the symbol's previous
    priced tick.  ``flags`` lists the failed checks in that order.
    """
    src = last_non_null(ticks, ["symbol"], ORDER, time_bucket(), "latest_price", "_prev_price", before=True)
    lp, hi, lo = F.col("latest_price"), F.col("high"), F.col("low")
    prices_nonpositive = F.exists(F.array(*[F.col(c) for c in PRICE_COLUMNS if c != "change_abs"]),
                                  lambda p: p <= 0)
    implied = lp - F.col("prev_close")
    jump = F.abs(F.try_divide((lp - F.col("_prev_price")).cast("double") * 100.0,
                              F.col("_prev_price").cast("double")))
    checks = [
        ("nonpositive_price", prices_nonpositive),
        ("negative_volume", F.col("volume") < 0),
        ("high_below_low", hi < lo),
        ("price_outside_range", (lp > hi) | (lp < lo)),
        ("change_mismatch", F.abs(F.col("change_abs") - implied) > tolerance),
        ("direction_mismatch",
         ((F.col("change_direction") == "UP") & (implied <= 0))
         | ((F.col("change_direction") == "DOWN") & (implied >= 0))
         | ((F.col("change_direction") == "NEUTRAL") & (implied != 0))),
        ("price_jump", jump > max_jump_pct),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (src.select("seq", "symbol", "time", flags.alias("flags"))
            .withColumn("anomalous", F.size("flags") > 0))


ANOMALY_FLAGS = ["nonpositive_price", "negative_volume", "high_below_low", "price_outside_range",
                 "change_mismatch", "direction_mismatch", "price_jump"]


def anomaly_summary(flagged: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange-local day: ticks, anomalous ticks and the count of each flag.

    ``flagged`` is the output of :func:`flag_anomalies`.  One hash
    aggregation, partially aggregated before the shuffle, so a busy symbol
    costs no more than its row count.
    """
    counts = [F.count_if(F.array_contains("flags", name)).alias(name) for name in ANOMALY_FLAGS]
    return (flagged.withColumn("trading_date", local_date("time", tz))
            .groupBy("symbol", "trading_date")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count_if("anomalous").alias("anomalous"), *counts))


def _reasons(checks) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def check_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``reasons``: codes of the tick table's constraints that a row breaks, in a fixed order.

    NULL values pass every check except the two not-null checks.  Lengths
    count Unicode code points.
    """
    price_limit = F.lit(10 ** 8)
    checks = [
        ("time_null", F.col("time").isNull()),
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_too_long", F.length("symbol") > 20),
        ("direction_too_long", F.length("change_direction") > 10),
        ("trade_time_too_long", F.length("trade_time") > 10),
        ("price_out_of_range",
         F.exists(F.array(*[F.col(c) for c in PRICE_COLUMNS]), lambda p: F.abs(p) >= price_limit)),
        ("pct_out_of_range", F.abs(F.col("change_pct")) >= F.lit(10 ** 6)),
        ("negative_volume", F.col("volume") < 0),
    ]
    reasons = _reasons([(n, F.coalesce(c, F.lit(False))) for n, c in checks])
    return ticks.withColumn("reasons", reasons)


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick with the reasons of :func:`check_ticks` and ``valid``."""
    return check_ticks(ticks).select("seq", "reasons").withColumn("valid", F.size("reasons") == 0)


SIGNALS = ["BUY", "SELL", "HOLD"]


def check_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``reasons``: codes of the prediction table's constraints that a row breaks, in a fixed order."""
    confs = ["lstm_confidence", "rnn_confidence", "prophet_confidence", "ensemble_confidence"]
    checks = [
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_too_long", F.length("symbol") > 10),
        ("date_null", F.col("trading_date").isNull()),
        ("bad_signal", F.col("signal").isNotNull() & ~F.col("signal").isin(*SIGNALS)),
        ("confidence_out_of_range",
         F.exists(F.array(*[F.col(c) for c in confs]), lambda c: (c < 0) | (c > 1))),
        ("duplicate_key", F.col("_key_rows") > 1),
    ]
    reasons = _reasons([(n, F.coalesce(c, F.lit(False))) for n, c in checks])
    counted = with_group_values(predictions, ["symbol", "trading_date"],
                                F.count(F.lit(1)).alias("_key_rows"))
    return counted.withColumn("reasons", reasons).drop("_key_rows")


def validate_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction with the reasons of :func:`check_predictions` and ``valid``."""
    return (check_predictions(predictions).select("symbol", "trading_date", "prediction_time", "reasons")
            .withColumn("valid", F.size("reasons") == 0))


def positions(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Ticks with ``pos``: 1-based position per symbol in ``(time, seq)`` order."""
    return ordered_position(ticks, ["symbol"], ORDER, time_bucket())
