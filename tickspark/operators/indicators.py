"""Technical indicators over daily bars and their importance for forecasting.

Bars are one row per symbol and day, so a symbol's whole daily history is
bounded by the calendar: windows partitioned by symbol are safe here.
Windows count bars, include the current bar, and a value that needs more
bars than exist is NULL.  Recursive averages (EMA, Wilder's RSI) run per
symbol in ``applyInPandas``; everything else is native window functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.operators.bars import closes
from tickspark.session import materialize


def _series(bars: DataFrame) -> DataFrame:
    return closes(bars).select(
        "symbol", "trading_date", F.col("close_price").cast("double").alias("close"),
        F.col("daily_high").cast("double").alias("high"), F.col("daily_low").cast("double").alias("low"),
        "daily_volume")


def _w():
    return Window.partitionBy("symbol").orderBy("trading_date")


def _last(n: int):
    return _w().rowsBetween(-(n - 1), 0)


def _full(expr, n: int, count_of=None):
    """``expr`` over the last ``n`` bars, NULL unless ``n`` values are present."""
    counted = F.count(count_of if count_of is not None else F.lit(1)).over(_last(n))
    return F.when(counted == n, expr.over(_last(n)))


def price_features(bars: DataFrame) -> DataFrame:
    """20-bar SMA, 1-bar rate of change, close/SMA ratio and high/low ratio per symbol and day."""
    s = _series(bars)
    prev = F.lag("close").over(_w())
    sma = _full(F.avg("close"), 20)
    return (s.withColumn("sma_20", sma)
            .withColumn("roc_1", F.when(prev != 0, (F.col("close") - prev) / prev * 100.0))
            .withColumn("ratio_sma", F.when(F.col("sma_20") != 0, F.col("close") / F.col("sma_20")))
            .withColumn("high_low_ratio", F.when(F.col("low") != 0, F.col("high") / F.col("low")))
            .select("symbol", "trading_date", "close", "sma_20", "roc_1", "ratio_sma", "high_low_ratio"))


def volatility_features(bars: DataFrame) -> DataFrame:
    """Bollinger bands (20, 2) and width, 14-bar ATR, 20-bar deviation of returns."""
    s = _series(bars)
    prev = F.lag("close").over(_w())
    tr = F.when(prev.isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull(),
                F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                           F.abs(F.col("low") - prev)))
    s = (s.withColumn("_tr", tr)
         .withColumn("_ret", F.when(prev != 0, F.col("close") / prev - 1.0))
         .withColumn("mid", _full(F.avg("close"), 20))
         .withColumn("_sd", _full(F.stddev_pop("close"), 20))
         .withColumn("atr_14", _full(F.avg("_tr"), 14, F.col("_tr")))
         .withColumn("ret_sd_20", _full(F.stddev_samp("_ret"), 20, F.col("_ret"))))
    return s.select(
        "symbol", "trading_date", "mid",
        (F.col("mid") + 2 * F.col("_sd")).alias("upper"), (F.col("mid") - 2 * F.col("_sd")).alias("lower"),
        F.when(F.col("mid") != 0, 4 * F.col("_sd") / F.col("mid")).alias("width"),
        "atr_14", "ret_sd_20")


def volume_features(bars: DataFrame) -> DataFrame:
    """On-balance volume, 20-bar average volume and volume ratio."""
    s = _series(bars)
    prev = F.lag("close").over(_w())
    step = F.coalesce(F.signum(F.col("close") - prev), F.lit(0.0)).cast("bigint") * F.col("daily_volume")
    running = _w().rowsBetween(Window.unboundedPreceding, 0)
    s = (s.withColumn("_step", step)
         .withColumn("obv", F.sum("_step").over(running).cast("bigint"))
         .withColumn("vol_sma_20", _full(F.avg(F.col("daily_volume").cast("double")), 20)))
    return s.select("symbol", "trading_date", "obv", "vol_sma_20",
                    F.when(F.col("vol_sma_20") != 0, F.col("daily_volume") / F.col("vol_sma_20"))
                    .alias("vol_ratio"))


RSI_PERIOD = 14
STOCH_K, STOCH_D = 14, 3
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

MOMENTUM = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trading_date", T.DateType()),
    T.StructField("rsi_14", T.DoubleType()), T.StructField("macd", T.DoubleType()),
    T.StructField("macd_signal", T.DoubleType()), T.StructField("macd_hist", T.DoubleType()),
])


def _recursive(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trading_date")
    close = pdf["close"].astype(float)
    delta = close.diff()
    gain = delta.clip(lower=0.0)
    loss = -delta.clip(upper=0.0)
    alpha = 1.0 / RSI_PERIOD
    avg_gain = gain.ewm(alpha=alpha, adjust=False, min_periods=RSI_PERIOD).mean()
    avg_loss = loss.ewm(alpha=alpha, adjust=False, min_periods=RSI_PERIOD).mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(avg_loss == 0, np.where(avg_gain == 0, 50.0, 100.0),
                       100.0 - 100.0 / (1.0 + avg_gain / avg_loss))
    rsi = pd.Series(rsi, index=close.index).where(avg_gain.notna())
    fast = close.ewm(span=MACD_FAST, adjust=False, min_periods=MACD_FAST).mean()
    slow = close.ewm(span=MACD_SLOW, adjust=False, min_periods=MACD_SLOW).mean()
    macd = fast - slow
    signal = macd.ewm(span=MACD_SIGNAL, adjust=False, min_periods=MACD_SIGNAL).mean()
    return pd.DataFrame({"symbol": pdf["symbol"], "trading_date": pdf["trading_date"],
                         "rsi_14": rsi, "macd": macd, "macd_signal": signal,
                         "macd_hist": macd - signal})


def momentum_features(bars: DataFrame) -> DataFrame:
    """RSI(14) with Wilder smoothing, stochastic %K(14)/%D(3), MACD(12, 26, 9) per symbol and day.

    Stochastic values use daily high and low; recursive averages are seeded
    with the first bar and NULL until their period has elapsed.
    """
    s = _series(bars)
    lo = _full(F.min("low"), STOCH_K)
    hi = _full(F.max("high"), STOCH_K)
    stoch = (s.withColumn("_lo", lo).withColumn("_hi", hi)
             .withColumn("stoch_k", F.when(F.col("_hi") > F.col("_lo"),
                                           (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * 100.0))
             .withColumn("stoch_d", _full(F.avg("stoch_k"), STOCH_D, F.col("stoch_k")))
             .select("symbol", "trading_date", "stoch_k", "stoch_d"))
    rec = s.select("symbol", "trading_date", "close").groupBy("symbol").applyInPandas(_recursive, MOMENTUM)
    return (rec.join(stoch, ["symbol", "trading_date"])
            .select("symbol", "trading_date", "rsi_14", "stoch_k", "stoch_d", "macd", "macd_signal",
                    "macd_hist"))


FEATURES = ["roc_1", "ratio_sma", "high_low_ratio", "rsi_14", "stoch_k", "stoch_d", "macd_rel",
            "macd_hist_rel", "width", "atr_rel", "ret_sd_20", "vol_ratio"]


def feature_table(bars: DataFrame) -> DataFrame:
    """Indicators per symbol and day with the target: next bar's close relative to today's (%)."""
    p = price_features(bars)
    m = momentum_features(bars)
    v = volatility_features(bars)
    vol = volume_features(bars)
    t = (p.join(m, ["symbol", "trading_date"]).join(v, ["symbol", "trading_date"])
         .join(vol, ["symbol", "trading_date"]))
    nxt = F.lead("close").over(_w())
    return (t.withColumn("macd_rel", F.try_divide("macd", "close"))
            .withColumn("macd_hist_rel", F.try_divide("macd_hist", "close"))
            .withColumn("atr_rel", F.try_divide("atr_14", "close"))
            .withColumn("target", F.try_divide(nxt - F.col("close"), F.col("close")) * 100.0))


def feature_importance(bars: DataFrame, trees: int = 50, seed: int = 7) -> DataFrame:
    """Rank indicators by random-forest and gradient-boosted-tree importance.

    One model of each kind is trained with MLlib over the pooled rows of all
    symbols that have a next-day target.  Missing indicator values (warm-up
    bars, days without high/low) are filled with the indicator's median; an
    indicator that is never available gets importance NULL and no rank.
    Importances come back as one small vector per model.
    """
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    rows = materialize(feature_table(bars).filter(F.col("target").isNotNull()))
    counts = rows.select([F.count(c).alias(c) for c in FEATURES]).first().asDict()
    usable = [c for c in FEATURES if counts[c] > 0]
    filled = [f"{c}_f" for c in usable]
    imputed = Imputer(inputCols=usable, outputCols=filled, strategy="median").fit(rows).transform(rows)
    data = materialize(VectorAssembler(inputCols=filled, outputCol="features").transform(imputed)
                       .select("features", "target"))
    rf = RandomForestRegressor(labelCol="target", numTrees=trees, seed=seed).fit(data)
    gbt = GBTRegressor(labelCol="target", maxIter=trees, seed=seed).fit(data)
    scores = {c: (float(rf.featureImportances[i]), float(gbt.featureImportances[i]))
              for i, c in enumerate(usable)}
    spark = bars.sparkSession
    table = spark.createDataFrame(
        [(f, *scores.get(f, (None, None))) for f in FEATURES],
        "feature string, rf_importance double, gbt_importance double")
    w_rf = Window.orderBy(F.desc_nulls_last("rf_importance"), "feature")
    w_gbt = Window.orderBy(F.desc_nulls_last("gbt_importance"), "feature")
    return (table.withColumn("rf_rank", F.when(F.col("rf_importance").isNotNull(),
                                               F.row_number().over(w_rf)))
            .withColumn("gbt_rank", F.when(F.col("gbt_importance").isNotNull(),
                                           F.row_number().over(w_gbt)))
            .withColumn("mean_importance", (F.col("rf_importance") + F.col("gbt_importance")) / 2)
            .orderBy(F.desc_nulls_last("mean_importance"), "feature"))


# Stands for an indicator without a value; below every real one, so that trees can set it apart.
NO_VALUE = -1e9


def forecast_cases(bars: DataFrame) -> DataFrame:
    """Each positive close that has a later one, with that one's date and value and the day's indicators."""
    series = (closes(bars).filter(F.col("close_price") > 0)
              .select("symbol", "trading_date", F.col("close_price").cast("double").alias("close"))
              .withColumn("next_date", F.lead("trading_date").over(_w()))
              .withColumn("actual", F.lead("close").over(_w())).filter(F.col("actual").isNotNull()))
    found = feature_table(bars).select("symbol", "trading_date", *FEATURES)
    filled = [F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(NO_VALUE)).alias(c) for c in FEATURES]
    return series.join(found, ["symbol", "trading_date"], "left").select(*series.columns, *filled)


def case_cutoff(cases: DataFrame, train_percent: int = 80):
    """The case date that ``train_percent`` of all case dates precede; None without cases."""
    days = F.sort_array(F.collect_set("trading_date"))
    return cases.agg(F.get(days, F.floor(F.size(days) * train_percent / 100).cast("int"))).first()[0]


def fit_indicator_model(cases: DataFrame, cutoff, trees: int = 100, depth: int = 5, seed: int = 7):
    """A random forest of the next close's relative change, for all symbols together.

    It learns only from cases whose next close is dated before ``cutoff``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    known = (cases.filter(F.col("next_date") < F.lit(cutoff))
             .withColumn("change", F.ln(F.col("actual") / F.col("close"))))
    forest = RandomForestRegressor(labelCol="change", predictionCol="predicted_change", numTrees=trees,
                                   maxDepth=depth, minInstancesPerNode=20, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def apply_indicator_model(model, cases: DataFrame, cutoff) -> DataFrame:
    """Forecast next closes, in price units, of the cases dated on or after ``cutoff``."""
    return (model.transform(cases.filter(F.col("trading_date") >= F.lit(cutoff)))
            .select("symbol", "trading_date", "close", "next_date", "actual",
                    (F.col("close") * F.exp("predicted_change")).alias("predicted")))
