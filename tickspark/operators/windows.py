"""Training data: sliding windows, chronological splits and min-max scaling.

Daily series have at most one row per symbol and day, so their windows are
partitioned by symbol.  Intraday windows are built over the price-change
series with :func:`tickspark.operators.sequential.trailing_arrays`, which cuts
each symbol into fixed-size chunks so that a busy symbol spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.bars import closes
from tickspark.operators.sequential import ordered_position, time_bucket, trailing_arrays

DAILY_LOOKBACK = 30
INTRADAY_LOOKBACK = 50


def close_series(bars: DataFrame) -> DataFrame:
    """Per symbol, the non-NULL daily closes as doubles with a zero-based ``pos``."""
    w = Window.partitionBy("symbol").orderBy("trading_date")
    return (closes(bars).select("symbol", "trading_date",
                                F.col("close_price").cast("double").alias("close"))
            .withColumn("pos", (F.row_number().over(w) - 1).cast("int")))


def sliding_sequences(series: DataFrame, lookback: int = DAILY_LOOKBACK,
                      value: str = "close") -> DataFrame:
    """Stride-1 windows: ``x`` = the previous ``lookback`` values oldest first, ``y`` = current.

    A symbol with n values gives max(n - lookback, 0) windows; windows cross
    calendar gaps.
    """
    w = Window.partitionBy("symbol").orderBy("pos").rowsBetween(-lookback, -1)
    return (series.withColumn("x", F.collect_list(value).over(w))
            .filter(F.size("x") == lookback)
            .select("symbol", "pos", "trading_date", "x", F.col(value).alias("y")))


def intraday_sequences(changes: DataFrame, lookback: int = INTRADAY_LOOKBACK,
                       chunk_rows: int = 8192) -> DataFrame:
    """Windows over the price-change series: the previous ``lookback`` prices and the current one.

    ``pos`` is the target's 1-based position in its symbol's change series.
    """
    series = (changes.select("seq", "symbol", "time", "trading_date",
                             F.col("price").cast("double").alias("y")))
    numbered = ordered_position(series, ["symbol"], ["time", "seq"], time_bucket(), name="pos")
    windows = trailing_arrays(numbered, ["symbol"], "pos", "y", lookback, "x", chunk_rows)
    return (windows.filter(F.size("x") == lookback)
            .select("seq", "symbol", "time", "trading_date", "x", "y", "pos"))


def last_sequence(series: DataFrame, lookback: int = DAILY_LOOKBACK,
                  value: str = "close") -> DataFrame:
    """Each symbol's final ``lookback`` values, newest last; shorter series are absent."""
    w = Window.partitionBy("symbol").orderBy(F.desc("trading_date"))
    tail = series.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= lookback)
    return (tail.groupBy("symbol")
            .agg(F.sort_array(F.collect_list(F.struct("trading_date", value))).alias("_v"),
                 F.max("trading_date").alias("last_date"))
            .filter(F.size("_v") == lookback)
            .select("symbol", "last_date", F.transform("_v", lambda s: s[value]).alias("x")))


def ratio_split(sequences: DataFrame, test_size: float = 0.2, order: str = "pos") -> DataFrame:
    """First ``floor(n * (1 - test_size))`` windows of each symbol are ``train``, the rest ``test``."""
    w = Window.partitionBy("symbol")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(order)) - 1
    n_train = F.floor(F.count(F.lit(1)).over(w) * (1.0 - test_size))
    return sequences.withColumn(
        "split", F.when(rank < n_train, F.lit("train")).otherwise(F.lit("test")))


TRAIN_DAYS = 60
FALLBACK_TRAIN_SHARE = 0.8


def date_cutoffs(changes: DataFrame, train_days: int = TRAIN_DAYS,
                 share: float = FALLBACK_TRAIN_SHARE) -> DataFrame:
    """Per symbol, the first test date: the date after ``train_days`` dates, or at ``share``."""
    dates = changes.select("symbol", "trading_date").distinct()
    w = Window.partitionBy("symbol").orderBy("trading_date")
    numbered = (dates.withColumn("_i", F.row_number().over(w) - 1)
                .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))
    index = F.when(F.col("_n") > train_days, F.lit(train_days)).otherwise(
        F.floor(F.col("_n") * share))
    return (numbered.filter(F.col("_i") == index)
            .select("symbol", F.col("trading_date").alias("cutoff")))


def date_split(sequences: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Windows dated before their symbol's cutoff are ``train``, others ``test``."""
    return (sequences.join(cutoffs, "symbol")
            .withColumn("split", F.when(F.col("trading_date") < F.col("cutoff"), F.lit("train"))
                        .otherwise(F.lit("test"))))


def _safe_range(lo, hi):
    rng = hi - lo
    return F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def minmax_invert(scaled, lo, hi) -> F.Column:
    """Back to original units: ``scaled * (hi - lo) + lo`` (a zero range multiplies by 1)."""
    lo, hi = (F.col(c) if isinstance(c, str) else c for c in (lo, hi))
    s = F.col(scaled) if isinstance(scaled, str) else scaled
    return s * _safe_range(lo, hi) + lo


def ordered_head(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort, not a full sort)."""
    return df.orderBy(*order).limit(n)


def minmax_scale(series: DataFrame, value: str = "close") -> DataFrame:
    """Scale each symbol's values by its own min and max; a zero range divides by 1."""
    w = Window.partitionBy("symbol")
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return (series.withColumn("lo", lo).withColumn("hi", hi)
            .withColumn("scaled", (F.col(value) - F.col("lo")) / _safe_range(F.col("lo"), F.col("hi"))))


def minmax_by_position(split: DataFrame, lookback: int = INTRADAY_LOOKBACK) -> DataFrame:
    """Scale windows with a min and max per lag position and for the target, from train windows.

    Returns the windows with ``xs``, ``ys`` and the bounds ``lo``/``hi`` (one
    value per position, then the target's).  Test values are not clipped.
    """
    each = [F.get("x", F.lit(i)) for i in range(lookback)] + [F.col("y")]
    bounds = (split.filter(F.col("split") == "train").groupBy("symbol")
              .agg(F.array(*[F.min(v) for v in each]).alias("lo"), F.array(*[F.max(v) for v in each]).alias("hi")))
    scaled = split.join(bounds, "symbol")
    xs = F.transform("x", lambda v, i: (v - F.col("lo")[i])
                     / _safe_range(F.col("lo")[i], F.col("hi")[i]))
    ys = (F.col("y") - F.element_at("lo", -1)) / _safe_range(F.element_at("lo", -1),
                                                             F.element_at("hi", -1))
    return scaled.withColumn("xs", xs).withColumn("ys", ys)


def split_summary(split: DataFrame, daily_last: DataFrame, changes: DataFrame) -> DataFrame:
    """Per symbol: window counts per split, cutoff, daily rows on each side, changes per close."""
    seqs = (split.groupBy("symbol")
            .agg(F.first("cutoff").alias("cutoff"),
                 F.count_if(F.col("split") == "train").alias("seq_train"),
                 F.count_if(F.col("split") == "test").alias("seq_test")))
    daily = (daily_last.join(seqs.select("symbol", "cutoff"), "symbol")
             .groupBy("symbol")
             .agg(F.count_if(F.col("date") < F.col("cutoff")).alias("daily_train"),
                  F.count_if(F.col("date") >= F.col("cutoff")).alias("daily_test"),
                  F.count(F.lit(1)).alias("_closes")))
    n_changes = changes.groupBy("symbol").agg(F.count(F.lit(1)).alias("_changes"))
    return (seqs.join(daily, "symbol", "left").join(n_changes, "symbol", "left")
            .select("symbol", "cutoff", "seq_train", "seq_test",
                    F.coalesce("daily_train", F.lit(0)).cast("bigint").alias("daily_train"),
                    F.coalesce("daily_test", F.lit(0)).cast("bigint").alias("daily_test"),
                    F.try_divide(F.col("_changes").cast("double"), F.col("_closes").cast("double"))
                    .alias("per_close")))
