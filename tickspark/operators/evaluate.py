"""Evaluation of held-out forecasts: errors, metrics, end-of-day series, comparisons.

Inputs are "scored" rows ``(symbol, model, time, trading_date, actual,
predicted)``.  Metrics are one grouped aggregation per (symbol, model), so
tick-grain rows of a busy symbol are combined on every partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import model_confidence, nan_to_null
from tickspark.operators.sequential import time_seq_key
from tickspark.schemas import MODEL_ORDER

METRICS = ["RMSE", "MAE", "MAPE", "R2"]
CHALLENGER = "lstm"
BASELINE = "prophet"


def eod_predictions(scored: DataFrame) -> DataFrame:
    """Per (symbol, model, trading_date): actual and forecast of the row with the greatest (time, seq)."""
    key = time_seq_key()
    return (scored.groupBy("symbol", "model", "trading_date")
            .agg(F.max("time").alias("time"),
                 F.max_by(nan_to_null("actual"), key).alias("eod_actual"),
                 F.max_by(nan_to_null("predicted"), key).alias("eod_predicted")))


def as_scored(eod: DataFrame) -> DataFrame:
    """End-of-day rows in scored form (``actual``, ``predicted``)."""
    return eod.withColumnRenamed("eod_actual", "actual").withColumnRenamed("eod_predicted", "predicted")


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Per forecast: error, absolute error, % error (NULL for a zero actual) and error band."""
    a = F.col("actual").cast("double")
    p = nan_to_null("predicted")
    e = a - p
    return scored.select(
        "seq", "symbol", "model", e.alias("error"), F.abs(e).alias("abs_error"),
        F.when(a != 0, e / a * 100.0).alias("pct_error"),
        (p - F.abs(e)).alias("band_low"), (p + F.abs(e)).alias("band_high"))


def regression_metrics(scored: DataFrame, by: tuple[str, ...] = ("symbol", "model")) -> DataFrame:
    """n, MSE, RMSE, MAE, R² and MAPE per group over rows with a usable actual and forecast.

    R² = 1 - SSE / SST; constant actuals give 1 when every error is 0, else 0;
    a single row gives NULL.  MAPE is NULL when any actual is 0.
    """
    a = F.col("actual").cast("double")
    p = F.col("predicted").cast("double")
    usable = scored.filter(a.isNotNull() & p.isNotNull() & ~F.isnan(a) & ~F.isnan(p))
    e = a - p
    agg = usable.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("MAE"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        F.count_if(a == 0).alias("_zeros"),
        F.avg(F.abs(F.try_divide(e, a))).alias("_ape"))
    r2 = (F.when(F.col("n") == 1, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1.0 - F.col("_sse") / F.col("_sst")))
    mse = F.col("_sse") / F.col("n")
    return agg.select(*by, "n", mse.alias("MSE"), F.sqrt(mse).alias("RMSE"), "MAE",
                      r2.alias("R2"),
                      F.when(F.col("_zeros") == 0, F.col("_ape") * 100.0).alias("MAPE"))


def confidences(metrics: DataFrame) -> DataFrame:
    """Fresh-model confidence: held-out R² clamped to [0, 1], NULL as 0."""
    return metrics.select("symbol", "model", model_confidence("R2").alias("confidence"))


def directional_accuracy(eod: DataFrame) -> DataFrame:
    """Per (symbol, model): % of day-to-day steps where forecast and actual both rose or both did not.

    Each series is compared with its own previous value; flat is "did not
    rise".  0.0 with fewer than two rows.
    """
    rows = eod.filter(F.col("eod_predicted").isNotNull())
    w = Window.partitionBy("symbol", "model").orderBy("trading_date")
    steps = (rows.withColumn("_pa", F.lag("eod_actual").over(w))
             .withColumn("_pp", F.lag("eod_predicted").over(w)))
    match = F.when(F.col("_pa").isNotNull(),
                   ((F.col("eod_actual") > F.col("_pa")) == (F.col("eod_predicted") > F.col("_pp")))
                   .cast("double"))
    return (steps.groupBy("symbol", "model")
            .agg(F.coalesce(F.avg(match) * 100.0, F.lit(0.0)).alias("accuracy")))


def eod_comparison(eod: DataFrame, challenger: str = CHALLENGER, baseline: str = BASELINE) -> DataFrame:
    """Per (symbol, day) present for both models: actual, both forecasts, errors and % errors."""
    c = eod.filter(F.col("model") == challenger).select(
        "symbol", "trading_date", F.col("eod_actual").alias("actual"),
        F.col("eod_predicted").alias(f"{challenger}_pred"))
    b = eod.filter(F.col("model") == baseline).select(
        "symbol", "trading_date", F.col("eod_predicted").alias(f"{baseline}_pred"))
    joined = c.join(b, ["symbol", "trading_date"])
    a = F.col("actual")
    cols = ["symbol", "trading_date", "actual", f"{challenger}_pred", f"{baseline}_pred"]
    out = joined
    for m in (challenger, baseline):
        out = out.withColumn(f"{m}_error", a - F.col(f"{m}_pred"))
    for m in (challenger, baseline):
        out = out.withColumn(f"{m}_pct_error", F.when(a != 0, F.col(f"{m}_error") / a * 100.0))
    return out.select(*cols, f"{challenger}_error", f"{baseline}_error",
                      f"{challenger}_pct_error", f"{baseline}_pct_error")


def error_histogram(eod: DataFrame, bins: int = 15) -> DataFrame:
    """Equal-width counts of each model's end-of-day errors over that model's own range.

    A zero range is widened by 0.5 on each side; the last bin is closed.  All
    bins are returned, empty ones with count 0.
    """
    err = (eod.select("model", (F.col("eod_actual") - F.col("eod_predicted")).alias("e"))
           .filter(F.col("e").isNotNull()))
    rng = (err.groupBy("model").agg(F.min("e").alias("lo"), F.max("e").alias("hi"))
           .withColumn("_flat", F.col("lo") == F.col("hi"))
           .withColumn("lo", F.when(F.col("_flat"), F.col("lo") - 0.5).otherwise(F.col("lo")))
           .withColumn("hi", F.when(F.col("_flat"), F.col("hi") + 0.5).otherwise(F.col("hi")))
           .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
           .drop("_flat"))
    binned = (err.join(rng, "model")
              .withColumn("bin", F.least(F.floor((F.col("e") - F.col("lo")) / F.col("w")) + 1,
                                         F.lit(bins)).cast("int"))
              .groupBy("model", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("model", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["model", "bin"], "left")
            .select("model", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def error_extremes(eod: DataFrame) -> DataFrame:
    """Per (symbol, model): min, max and mean absolute EOD error and the band last actual ± MAE."""
    rows = eod.filter(F.col("eod_actual").isNotNull() & F.col("eod_predicted").isNotNull())
    ae = F.abs(F.col("eod_actual") - F.col("eod_predicted"))
    agg = rows.groupBy("symbol", "model").agg(
        F.min(ae).alias("min_abs_error"), F.max(ae).alias("max_abs_error"), F.avg(ae).alias("mae"),
        F.max_by("eod_actual", "trading_date").alias("_last"))
    return agg.select("symbol", "model", "min_abs_error", "max_abs_error", "mae",
                      (F.col("_last") - F.col("mae")).alias("band_low"),
                      (F.col("_last") + F.col("mae")).alias("band_high"))


def eod_metrics(eod: DataFrame) -> DataFrame:
    """Regression metrics and directional accuracy of the end-of-day series per (symbol, model)."""
    return (regression_metrics(as_scored(eod))
            .join(directional_accuracy(eod), ["symbol", "model"], "full_outer"))


def head_to_head(eod: DataFrame, challenger: str = CHALLENGER, baseline: str = BASELINE) -> DataFrame:
    """Per symbol with both models: winner of each metric, RMSE gain %, R² and accuracy differences.

    Lower RMSE, MAE, MAPE and higher R² and accuracy win; ties or a NULL on
    either side go to the baseline.
    """
    m = eod_metrics(eod.filter(F.col("model").isin(challenger, baseline)))
    cols = ["RMSE", "MAE", "MAPE", "R2", "accuracy"]
    wide = m.groupBy("symbol").agg(
        *[F.max(F.when(F.col("model") == challenger, F.col(c))).alias(f"c_{c}") for c in cols],
        *[F.max(F.when(F.col("model") == baseline, F.col(c))).alias(f"b_{c}") for c in cols],
        F.count_if(F.col("model") == challenger).alias("_nc"),
        F.count_if(F.col("model") == baseline).alias("_nb"))
    wide = wide.filter((F.col("_nc") > 0) & (F.col("_nb") > 0))

    def winner(c, lower_wins):
        better = (F.col(f"c_{c}") < F.col(f"b_{c}")) if lower_wins else (F.col(f"c_{c}") > F.col(f"b_{c}"))
        return F.when(F.coalesce(better, F.lit(False)), F.lit(challenger)).otherwise(F.lit(baseline))

    return wide.select(
        "symbol",
        winner("RMSE", True).alias("rmse_winner"), winner("MAE", True).alias("mae_winner"),
        winner("MAPE", True).alias("mape_winner"), winner("R2", False).alias("r2_winner"),
        winner("accuracy", False).alias("accuracy_winner"),
        F.when(F.col("b_RMSE") != 0, (F.col("b_RMSE") - F.col("c_RMSE")) / F.col("b_RMSE") * 100.0)
        .alias("rmse_gain_pct"),
        (F.col("c_R2") - F.col("b_R2")).alias("r2_diff"),
        (F.col("c_accuracy") - F.col("b_accuracy")).alias("accuracy_diff"))


def metrics_table(eod: DataFrame, split_sizes: DataFrame,
                  challenger: str = CHALLENGER, baseline: str = BASELINE) -> DataFrame:
    """Per symbol, metric rows (R2, RMSE, MAE, MAPE, accuracy, train_samples) by model columns.

    ``split_sizes`` carries ``symbol, seq_train, daily_train``: the training
    sample counts of the challenger and the baseline.
    """
    compared = eod.filter(F.col("model").isin(challenger, baseline))
    m = eod_metrics(compared)
    names = ["R2", "RMSE", "MAE", "MAPE", "accuracy"]
    long = m.select("symbol", "model", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_o"), F.lit(n).alias("metric"), F.col(n).cast("double").alias("v"))
        for i, n in enumerate(names)])).alias("r")).select("symbol", "model", "r.*")
    wide = long.groupBy("symbol", "_o", "metric").agg(
        F.max(F.when(F.col("model") == challenger, F.col("v"))).alias(challenger),
        F.max(F.when(F.col("model") == baseline, F.col("v"))).alias(baseline))
    # A symbol whose forecasts are all missing has no metrics but keeps its rows.
    symbols = compared.select("symbol").distinct()
    grid = symbols.select("symbol", F.posexplode(F.array(*map(F.lit, names))).alias("_o", "metric"))
    wide = grid.join(wide, ["symbol", "_o", "metric"], "left")
    samples = (symbols.join(split_sizes, "symbol", "left")
               .select("symbol", F.lit(len(names)).alias("_o"), F.lit("train_samples").alias("metric"),
                       F.col("seq_train").cast("double").alias(challenger),
                       F.col("daily_train").cast("double").alias(baseline)))
    return (wide.unionByName(samples).orderBy("symbol", "_o")
            .select("symbol", "metric", challenger, baseline))


def best_model(metrics: DataFrame, metric: str = "RMSE") -> DataFrame:
    """Per symbol, the model with the lowest ``metric`` (highest for R2); ties in model order."""
    order_idx = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    key = -F.col(metric) if metric == "R2" else F.col(metric)
    return (metrics.filter(F.col(metric).isNotNull())
            .groupBy("symbol")
            .agg(F.min_by(F.struct("model", metric), F.struct(key, order_idx)).alias("r"))
            .select("symbol", "r.*"))


def metrics_long(metrics: DataFrame, names=METRICS) -> DataFrame:
    """(symbol, model, metric, value) rows for the named metric columns."""
    return metrics.unpivot(["symbol", "model"], list(names), "metric", "value")


def model_ranking(metrics: DataFrame) -> DataFrame:
    """Mean of each metric per model and its ascending rank within the metric (NULLs last)."""
    means = metrics_long(metrics).groupBy("metric", "model").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy("metric").orderBy(F.asc_nulls_last("mean"), F.asc("model"))
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def model_summary(metrics: DataFrame) -> DataFrame:
    """Per (model, metric): mean, sample deviation, min and max across symbols, to 3 decimals."""
    long = metrics_long(metrics)
    agg = long.groupBy("model", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return agg.select("model", "metric", *[F.bround(c, 3).alias(c) for c in ["mean", "std", "min", "max"]])


def rmse_pivot(metrics: DataFrame) -> DataFrame:
    """Symbol by model matrix of RMSE."""
    return metrics.groupBy("symbol").pivot("model", MODEL_ORDER).agg(F.max("RMSE"))


def metric_box_stats(metrics: DataFrame, names=("RMSE", "MAE", "MAPE")) -> DataFrame:
    """Box-plot numbers per (model, metric): quartiles, 1.5-IQR whiskers and outlier count."""
    long = metrics_long(metrics, names).filter(F.col("value").isNotNull())
    q = (long.groupBy("model", "metric")
         .agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
         .select("model", "metric", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
         .withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return (long.join(q, ["model", "metric"])
            .groupBy("model", "metric", "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                 F.count_if(~inside).alias("outliers")))


def top_by_mean_r2(metrics: DataFrame, n: int = 3) -> DataFrame:
    """Symbols with the best R² averaged over their models."""
    means = (metrics.filter(F.col("R2").isNotNull()).groupBy("symbol")
             .agg(F.avg("R2").alias("mean_r2")))
    order = [F.desc("mean_r2"), F.asc("symbol")]
    top = means.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "mean_r2")


FALLBACK_MODEL = "rnn"
FALLBACK_FACTOR = 0.95


def study_forecasts(eod: DataFrame, challenger: str = CHALLENGER, baseline: str = BASELINE) -> DataFrame:
    """Each model's last test-day forecast with its clamped EOD R², plus a fallback copy.

    The fallback row (model ``rnn``) copies the challenger's forecast at 0.95
    times its confidence and is flagged ``is_fallback``.
    """
    rows = eod.filter(F.col("model").isin(challenger, baseline))
    last = (rows.groupBy("symbol", "model")
            .agg(F.max_by("eod_predicted", "trading_date").alias("prediction")))
    conf = confidences(regression_metrics(as_scored(rows)))
    base = (last.join(conf, ["symbol", "model"], "left")
            .select("symbol", "model", "prediction",
                    F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
                    F.lit(False).alias("is_fallback")))
    fallback = (base.filter(F.col("model") == challenger)
                .select("symbol", F.lit(FALLBACK_MODEL).alias("model"), "prediction",
                        (F.col("confidence") * FALLBACK_FACTOR).alias("confidence"),
                        F.lit(True).alias("is_fallback")))
    return base.unionByName(fallback)


def latest_run_predictions(forecasts: DataFrame) -> DataFrame:
    """Per (symbol, model): the prediction of the greatest ``run_at`` (NaN as NULL)."""
    return (forecasts.groupBy("symbol", "model")
            .agg(F.max_by(nan_to_null("prediction"), "run_at").alias("prediction")))


def model_results(metrics: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each (symbol, model)'s latest next forecast beside its held-out metrics."""
    return (metrics.join(latest_run_predictions(forecasts), ["symbol", "model"], "left")
            .select("symbol", "model", "prediction", "MSE", "RMSE", "MAE", "R2", "MAPE"))
