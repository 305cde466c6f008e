"""Spark jobs that fit, store, score and apply one forecaster per symbol.

Inputs are built with DataFrame operators (bars, windows, splits, scaling);
the fit runs in ``applyInPandas`` grouped by symbol, so symbols train in
parallel across executors.  Intraday windows of every symbol are dealt to the
same number of shards, which train in parallel and average their weights after
each epoch, so a busy symbol never has to fit in one task.
"""

from __future__ import annotations

import json
import pickle
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.functions import model_confidence, next_weekday, reused_confidence
from tickspark.operators.evaluate import regression_metrics
from tickspark.operators.forecast import additive, nets
from tickspark.operators.windows import (
    last_sequence, minmax_by_position, minmax_scale, ratio_split, sliding_sequences,
)
from tickspark.schemas import MODEL_ORDER, MODELS
from tickspark.session import balance_groups, checkpoint_dir, materialize, spread_groups
from tickspark.sources.sinks import overwrite_partitions, read_if_stored

NETWORKS = ("lstm", "rnn")
DAILY_NET = nets.NetConfig()
INTRADAY_NET = nets.NetConfig(cell="lstm", layers=2, lookback=50, epochs=100, batch=64, patience=15)
ADDITIVE = additive.AdditiveConfig()
INTRADAY_VALIDATION_SHARE = 0.2
INTRADAY_SHARDS = 4

SCORED = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("trading_date", T.DateType()), T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("error", T.StringType()),
])


def daily_config(cell: str, **overrides) -> nets.NetConfig:
    base = dict(nets.NetConfig().__dict__)
    base.update(cell=cell, **overrides)
    return nets.NetConfig(**base)


def _model_row(symbol, model, config, weights=None, lo=None, hi=None, history=None, error=None):
    return {"symbol": symbol, "model": model, "config": config,
            "weights": None if weights is None else [float(w) for w in weights],
            "scale_min": lo, "scale_max": hi,
            "history": history or [],
            "status": "failed" if error else "ok", "error": error}


def _stack(series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series]) if len(series) else np.zeros((0, 0))


# ---------------------------------------------------------------- daily networks

def _fit_daily_group(cfg: nets.NetConfig, model: str, pdf: pd.DataFrame) -> pd.DataFrame:
    symbol = pdf["symbol"].iloc[0]
    lo, hi = [float(pdf["lo"].iloc[0])], [float(pdf["hi"].iloc[0])]
    try:
        rows = pdf.dropna(subset=["pos"]).sort_values("pos")
        train = rows[rows["split"] == "train"]
        test = rows[rows["split"] == "test"]
        if len(train) == 0:
            raise ValueError("no training windows")
        weights, history = nets.fit(cfg, _stack(train["x"]), train["y"].to_numpy(float),
                                    _stack(test["x"]), test["y"].to_numpy(float),
                                    seed=nets.seed_for(symbol, model))
        out = _model_row(symbol, model, cfg.to_json(), weights, lo, hi, history)
    except Exception as exc:  # a failing symbol must not stop the others
        out = _model_row(symbol, model, cfg.to_json(), lo=lo, hi=hi,
                         error=f"{type(exc).__name__}: {exc}")
    return pd.DataFrame([out])


def daily_training_windows(series: DataFrame, lookback: int, test_size: float = 0.2) -> DataFrame:
    """Scaled daily windows with split and per-symbol bounds; one bounds row per symbol at least."""
    scaled = minmax_scale(series)
    bounds = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    seqs = ratio_split(sliding_sequences(scaled, lookback, value="scaled"), test_size)
    return bounds.join(seqs.select("symbol", "pos", "x", "y", "split"), "symbol", "left")


def fit_daily_network(series: DataFrame, symbols: DataFrame, cell: str = "lstm",
                      cfg: nets.NetConfig | None = None, test_size: float = 0.2) -> DataFrame:
    """One recurrent model per symbol in ``symbols`` on its min-max scaled daily closes.

    Validation (early stopping) uses the test windows, as the daily
    pipeline does; ``scale_min``/``scale_max`` hold the series' bounds.
    """
    cfg = cfg or daily_config(cell)
    data = daily_training_windows(series.join(symbols.select("symbol"), "symbol", "left_semi"),
                                  cfg.lookback, test_size)
    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_daily_group(cfg, cell, pdf)

    return balance_groups(data, "symbol").groupBy("symbol").applyInPandas(fit_group, MODELS)


# ---------------------------------------------------------------- intraday network

_STATE = "symbol string, done boolean, state binary"
_PART = "symbol string, n long, held long, squares double, loss double, steps long, values binary, error string"


def _start_fits(cfg: nets.NetConfig, batches):
    """The state of each symbol's fit before its first epoch; ``values`` has weights and both Adam moments."""
    for pdf in batches:
        states = []
        for r in pdf.itertuples():
            weights = nets.flatten(nets.init_params(cfg, np.random.default_rng(nets.seed_for(r.symbol, "lstm"))))
            values = np.stack([weights, 0 * weights, 0 * weights]).astype(np.float32)
            states.append(pickle.dumps({
                "lo": [float(v) for v in r.lo], "hi": [float(v) for v in r.hi], "values": values, "steps": 0,
                "epoch": 0, "loss": None, "best": None, "history": [], "error": None,
                "progress": nets.Progress(cfg.learning_rate)}))
        yield pd.DataFrame({"symbol": pdf["symbol"], "done": False, "state": states})


def _train_shard(cfg: nets.NetConfig, key, windows: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """Squared errors of the common weights on the shard's validation windows, then one epoch on its others."""
    if not len(windows) or not len(states):
        return pd.DataFrame(columns=[c.split()[0] for c in _PART.split(", ")])
    symbol, shard = key
    state = pickle.loads(states["state"].iloc[0])
    out = {"symbol": symbol, "n": 0, "held": 0, "squares": 0.0, "loss": 0.0, "steps": state["steps"],
           "values": b"", "error": None}
    try:
        params, m, v = ([p.astype(np.float32) for p in nets.unflatten(cfg, part)] for part in state["values"])
        rows = windows.sort_values("pos")
        held, train = rows[rows["held"]], rows[~rows["held"]]
        if len(held):
            errors = nets.predict(cfg, params, _stack(held["xs"])) - held["ys"].to_numpy(float)
            out.update(held=len(held), squares=float(np.sum(errors ** 2)))
        if len(train) and state["epoch"] < cfg.epochs:
            rng = np.random.default_rng(nets.seed_for(symbol, "lstm", str(shard), str(state["epoch"])))
            steps, loss = nets.run_epoch(cfg, params, m, v, state["steps"], state["progress"].lr,
                                         _stack(train["xs"]).astype(np.float32),
                                         train["ys"].to_numpy(np.float32), rng)
            values = np.stack([nets.flatten(part) for part in (params, m, v)]).astype(np.float32)
            out.update(n=len(train), loss=loss, steps=steps, values=values.tobytes())
    except Exception as exc:  # a failing symbol must not stop the others
        out["error"] = f"{type(exc).__name__}: {exc}"
    return pd.DataFrame([out])


def _join_shards(cfg: nets.NetConfig, key, parts: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """Judge the epoch before by its validation loss; unless the fit ends there, average the shards' new weights."""
    if states["done"].iloc[0]:
        return states
    state, done = pickle.loads(states["state"].iloc[0]), False
    try:
        if parts["error"].notna().any():
            raise RuntimeError(parts["error"].dropna().iloc[0])
        if state["epoch"]:
            held = int(parts["held"].sum())
            val = float(parts["squares"].sum() / held) if held else None
            state["history"].append({"epoch": state["epoch"], "loss": state["loss"], "val_loss": val})
            if state["progress"].follow(cfg, val if held else state["loss"]):
                state["best"] = state["values"][0]
            done = state["progress"].stall >= cfg.patience or state["epoch"] >= cfg.epochs
        if not done:
            trained = parts[parts["n"] > 0]
            share = trained["n"].to_numpy(float) / trained["n"].sum()
            values = [np.frombuffer(b, np.float32).reshape(3, -1) for b in trained["values"]]
            state.update(values=sum(w * v for w, v in zip(share, values)).astype(np.float32),
                         loss=float(share @ trained["loss"].to_numpy(float)), steps=int(trained["steps"].max()),
                         epoch=state["epoch"] + 1)
    except Exception as exc:  # a failing symbol must not stop the others
        state["error"], done = f"{type(exc).__name__}: {exc}", True
    return pd.DataFrame([{"symbol": key[0], "done": done, "state": pickle.dumps(state)}])


def _finished_models(cfg: nets.NetConfig, batches):
    for pdf in batches:
        states = [pickle.loads(b) for b in pdf["state"]]
        yield pd.DataFrame([_model_row(symbol, "lstm", cfg.to_json(), None if s["error"] else s["best"], s["lo"],
                                       s["hi"], s["history"], s["error"]) for symbol, s in zip(pdf["symbol"], states)],
                           columns=MODELS.fieldNames())


def _keep_states(states: DataFrame, progress: str | None = None, turn: int = 0) -> DataFrame:
    """Compute the states and cut their lineage, which would grow with each epoch.

    Stored progress holds the last two epochs, so a stop while one is written
    leaves the other.  Without it, a checkpoint alone would keep its size
    estimate, the product of all epochs' before it.
    """
    if progress:
        overwrite_partitions(states.select("*", F.lit(turn).alias("turn"), F.lit(turn % 2).alias("slot")), progress,
                             "slot")
        return _states_at(states.sparkSession.read.parquet(progress), turn)
    if checkpoint_dir(states.sparkSession):
        return states.sparkSession.createDataFrame(states.checkpoint().rdd, _STATE)
    return states.sparkSession.createDataFrame(states.collect(), _STATE)


def _states_at(stored: DataFrame, turn: int) -> DataFrame:
    return stored.filter((F.col("slot") == turn % 2) & (F.col("turn") == turn)).select("symbol", "done", "state")


def _fit_folder(progress: str, cfg: nets.NetConfig, windows: DataFrame, shards: int) -> str:
    """The folder of a fit's progress, named after its settings and windows: another input starts anew."""
    rows = windows.agg(F.count("*"), F.bit_xor(F.xxhash64(*windows.columns))).first()
    return f"{progress}/{sha256(repr((cfg.to_json(), shards, *rows)).encode()).hexdigest()[:16]}"


def _newest_states(spark: SparkSession, progress: str | None, symbols: int) -> tuple[DataFrame | None, int]:
    """The states of the last epoch that was stored for all symbols, and its turn."""
    stored = read_if_stored(spark, progress) if progress else None
    if stored is None:
        return None, 0
    whole = stored.groupBy("turn").count().filter(F.col("count") == symbols).agg(F.max("turn")).first()[0]
    return (None, 0) if whole is None else (_states_at(stored, whole), whole)


def fit_intraday_network(split_windows: DataFrame, cfg: nets.NetConfig = INTRADAY_NET,
                         val_share: float = INTRADAY_VALIDATION_SHARE, shards: int = INTRADAY_SHARDS,
                         progress: str | None = None) -> DataFrame:
    """One intraday LSTM per symbol on date-split, position-scaled windows.

    ``split_windows`` are intraday windows with ``pos``, ``split`` and
    ``cutoff``.  Validation is the last ``val_share`` of all training windows
    of a symbol.  The others are dealt to ``shards`` tasks, whatever their
    number; after each epoch the tasks' weights are averaged.  Each takes
    batches of ``cfg.batch / shards``, so an epoch has as many steps as in one
    task.  The learning rate follows the validation loss one epoch later.
    ``scale_min``/``scale_max`` hold the 50 position bounds followed by the
    target's.  The fits are computed when this is called.  Given a folder
    ``progress``, every epoch is stored there, and a fit of the same windows
    with the same settings goes on from the last one, to the same model.
    """
    scaled = minmax_by_position(split_windows, cfg.lookback).filter(F.col("split") == "train")
    symbols = materialize(scaled.groupBy("symbol").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.min("pos").alias("_from"), F.count("*").alias("_n")))
    at = F.col("pos") - F.col("_from")
    windows = materialize(spread_groups(scaled.join(symbols.select("symbol", "_from", "_n"), "symbol").select(
        "symbol", (at % shards).cast("int").alias("shard"), "pos", "xs", "ys",
        (at >= F.col("_n") - F.floor(F.col("_n") * val_share)).alias("held")), "symbol", "shard"))
    part = replace(cfg, batch=max(1, cfg.batch // shards))
    folder = progress and _fit_folder(progress, cfg, windows, shards)
    states, turn = _newest_states(split_windows.sparkSession, folder, symbols.count())
    if states is None:
        started = symbols.select("symbol", "lo", "hi").mapInPandas(lambda b: _start_fits(cfg, b), _STATE)
        states = _keep_states(started, folder)
    while not states.filter("not done").isEmpty():
        active = states.filter("not done").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        parts = windows.groupBy("symbol", "shard").cogroup(
            spread_groups(active, "symbol", "shard").groupBy("symbol", "shard")).applyInPandas(
            lambda key, w, s: _train_shard(part, key, w, s), _PART)
        turn += 1
        states = _keep_states(parts.groupBy("symbol").cogroup(states.groupBy("symbol")).applyInPandas(
            lambda key, p, s: _join_shards(cfg, key, p, s), _STATE), folder, turn)
    return states.mapInPandas(lambda b: _finished_models(cfg, b), MODELS)


# ---------------------------------------------------------------- additive model

def _fit_additive_group(cfg: additive.AdditiveConfig, pdf: pd.DataFrame) -> pd.DataFrame:
    symbol = pdf["symbol"].iloc[0]
    if len(pdf) < 2:
        return pd.DataFrame(columns=MODELS.fieldNames())
    y = pdf["value"].to_numpy(float)
    lo, hi = [float(np.min(y))], [float(np.max(y))]
    try:
        params = additive.fit(pd.to_datetime(pdf["date"]).to_numpy(), (y - lo[0]) / ((hi[0] - lo[0]) or 1.0), cfg)
        fitted = additive.predict(params, pd.to_datetime(pdf["date"]).to_numpy(), cfg)
        if not np.all(np.isfinite(fitted)):
            raise FloatingPointError("fitted values are not finite")
        out = _model_row(symbol, "prophet", cfg.to_json(), params, lo, hi, [])
    except Exception as exc:  # a failing symbol must not stop the others
        out = _model_row(symbol, "prophet", cfg.to_json(), lo=lo, hi=hi,
                         error=f"{type(exc).__name__}: {exc}")
    return pd.DataFrame([out])


def fit_additive_model(train_rows: DataFrame, cfg: additive.AdditiveConfig = ADDITIVE) -> DataFrame:
    """One additive model per symbol on ``(symbol, date, value)`` training rows (two or more)."""
    rows = train_rows.select("symbol", "date", F.col("value").cast("double").alias("value"))
    return (balance_groups(rows, "symbol")
            .groupBy("symbol").applyInPandas(lambda pdf: _fit_additive_group(cfg, pdf), MODELS))


# ---------------------------------------------------------------- stored models

def stored_models(fitted: DataFrame) -> DataFrame:
    """Stored model rows, one per (symbol, model)."""
    return fitted.dropDuplicates(["symbol", "model"])


def _cfg_int(name: str, default: int) -> F.Column:
    return F.coalesce(F.get_json_object("config", f"$.{name}").cast("int"), F.lit(default))


def expected_weights() -> F.Column:
    """Weight-vector length implied by a model row's config (NULL for unknown models)."""
    units, layers, dense = _cfg_int("units", 50), _cfg_int("layers", 3), _cfg_int("dense", 25)
    gates = F.when(F.col("model") == "lstm", 4).otherwise(1)
    first = (1 + units) * gates * units + gates * units
    rest = (layers - 1) * ((units + units) * gates * units + gates * units)
    net = first + rest + units * dense + dense + dense + 1
    order = _cfg_int("weekly_order", 3)
    add = 4 + 2 * _cfg_int("n_changepoints", ADDITIVE.n_changepoints) + 2 * order
    return (F.when(F.col("model").isin(*NETWORKS), net)
            .when(F.col("model") == "prophet", add))


def model_problem() -> F.Column:
    """Why a daily model row cannot be applied as it is stored; NULL if it can."""
    def whole(name: str, size) -> F.Column:
        filled = F.forall(name, lambda v: v.isNotNull())
        return F.coalesce(filled & (F.size(name) == size), F.lit(False))

    return (F.when(~whole("weights", expected_weights()), "stored weights are missing or incomplete")
            .when(~(whole("scale_min", F.lit(1)) & whole("scale_max", F.lit(1))),
                  "stored bounds are missing or incomplete"))


def usable_models(models: DataFrame) -> DataFrame:
    """Stored rows with status ok that can be applied as they are."""
    return models.filter((F.col("status") == "ok") & model_problem().isNull())


def models_to_train(eligible: DataFrame, models: DataFrame, retrain: bool = False,
                    require_usable: bool = False) -> DataFrame:
    """(symbol, model) pairs of eligible symbols without a stored ok model (all when retraining)."""
    wanted = eligible.select("symbol", F.explode(F.array(*[F.lit(m) for m in MODEL_ORDER]))
                             .alias("model"))
    if retrain:
        return wanted
    have = models.filter(F.col("status") == "ok")
    if require_usable:
        have = usable_models(have)
    return wanted.join(have.select("symbol", "model"), ["symbol", "model"], "left_anti")


def training_history(models: DataFrame) -> DataFrame:
    """One row per epoch of each stored model's training history."""
    return models.select("symbol", "model", F.inline("history")).select(
        "symbol", "model", "epoch", "loss", "val_loss")


def run_summary(models: DataFrame) -> DataFrame:
    """Symbols processed, successful (any ok model) and failed."""
    per = models.groupBy("symbol").agg(F.max((F.col("status") == "ok").cast("int")).alias("ok"))
    return (per.agg(F.count(F.lit(1)).alias("processed"),
                    F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("successful"))
            .withColumn("failed", F.col("processed") - F.col("successful")))


# ---------------------------------------------------------------- scoring

def _apply_model(row, x: np.ndarray, dates: np.ndarray) -> tuple[np.ndarray, str | None]:
    """Prices one stored model forecasts, from windows ``x`` or from ``dates``, and what went wrong.

    Forecasts that cannot be made are NaN.
    """
    none = np.full(len(dates), np.nan)
    if isinstance(row["problem"], str):
        return none, row["problem"]
    lo, hi = float(row["scale_min"][0]), float(row["scale_max"][0])
    rng = (hi - lo) or 1.0
    try:
        if row["model"] in NETWORKS:
            cfg = nets.NetConfig(**{**nets.NetConfig.from_json(row["config"]).__dict__, "cell": row["model"]})
            scaled = nets.predict(cfg, nets.unflatten(cfg, row["weights"]), (x - lo) / rng)
        else:
            scaled = additive.predict(row["weights"], dates, additive.AdditiveConfig.from_json(row["config"]))
    except Exception as exc:  # a failing model must not stop the others
        return none, f"{type(exc).__name__}: {exc}"
    prices = scaled * rng + lo
    fine = np.isfinite(prices)
    return np.where(fine, prices, np.nan), None if fine.all() else "forecast is not finite"


APPLIED = ["symbol", "model", "config", "weights", "scale_min", "scale_max"]


def _score_group(key, windows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, m in models.iterrows():
        w = windows[windows["kind"] == ("window" if m["model"] in NETWORKS else "day")]
        if len(w):
            pred, error = _apply_model(m, _stack(w["x"]) if m["model"] in NETWORKS else None,
                                       pd.to_datetime(w["trading_date"]).to_numpy())
            out.append(pd.DataFrame({"symbol": w["symbol"], "model": m["model"],
                                     "trading_date": w["trading_date"], "actual": w["y"].astype(float),
                                     "predicted": pred, "error": error}))
    return pd.concat(out) if out else pd.DataFrame(columns=SCORED.fieldNames())


def score(models: DataFrame, net_windows: DataFrame, additive_days: DataFrame) -> DataFrame:
    """Held-out forecasts in price units of every model with status ok.

    ``net_windows``: ``(symbol, trading_date, x, y)`` unscaled test windows,
    predicted by the symbol's networks from their true previous values.
    ``additive_days``: ``(symbol, trading_date, y)`` test days, predicted by
    the additive model from the date alone.  A model that cannot be applied
    keeps its rows, with a NULL forecast and the reason in ``error``.
    """
    rows = (net_windows.select("symbol", "trading_date", "x", "y", F.lit("window").alias("kind"))
            .unionByName(additive_days.select("symbol", "trading_date",
                                              F.lit(None).cast("array<double>").alias("x"), "y",
                                              F.lit("day").alias("kind"))))
    ok = models.filter(F.col("status") == "ok").select(*APPLIED, model_problem().alias("problem"))
    return (spread_groups(rows, "symbol").groupBy("symbol")
            .cogroup(spread_groups(ok, "symbol").groupBy("symbol"))
            .applyInPandas(_score_group, SCORED))


FORECAST = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("trading_date", T.DateType()), T.StructField("last_date", T.DateType()),
    T.StructField("target_date", T.DateType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def _predict_rows(batches):
    for pdf in batches:
        done = [_apply_model(r, None if r["x"] is None else np.asarray(r["x"], dtype=float)[None, :],
                             np.array([r["target_date"]], dtype="datetime64[D]")) for _, r in pdf.iterrows()]
        yield pdf[["symbol", "model", "last_date", "target_date"]].assign(
            trading_date=pdf["last_date"], prediction=[float(p[0]) for p, _ in done],
            error=[e for _, e in done])[FORECAST.fieldNames()]


def predict_next(models: DataFrame, series: DataFrame, lookback: int = 30) -> DataFrame:
    """One next-close forecast per stored ok model of a symbol with daily closes.

    Networks read the symbol's last ``lookback`` closes; the additive model is
    evaluated at the next weekday after the last close.  ``trading_date`` (the
    storage key) is the last close date.  A model that cannot be applied keeps
    its row, with a NULL forecast and the reason in ``error``.
    """
    last = series.groupBy("symbol").agg(F.max("trading_date").alias("last_date"))
    seqs = last_sequence(series, lookback).select("symbol", "x")
    short = F.when(F.col("model").isin(*NETWORKS) & F.col("x").isNull(), f"fewer than {lookback} closes")
    rows = (models.filter(F.col("status") == "ok").join(last, "symbol").join(seqs, "symbol", "left")
            .select(*APPLIED, "x", "last_date", next_weekday("last_date").alias("target_date"),
                    F.coalesce(model_problem(), short).alias("problem")))
    return rows.mapInPandas(_predict_rows, FORECAST)


def fresh_confidence(scored: DataFrame) -> DataFrame:
    """Confidence of freshly fitted models: held-out R² clamped to [0, 1]."""
    return regression_metrics(scored).select("symbol", "model", model_confidence("R2").alias("confidence"))


def reused_confidences(models: DataFrame) -> DataFrame:
    return models.select("symbol", "model", reused_confidence("model").alias("confidence"))


def config_json(cfg) -> str:
    return json.dumps(cfg.__dict__, sort_keys=True)


SCORED_TICKS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("time", T.TimestampType()),
    T.StructField("trading_date", T.DateType()), T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
])


def _score_intraday_group(key, windows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    if len(windows) == 0 or len(models) == 0:
        return pd.DataFrame(columns=SCORED_TICKS.fieldNames())
    m = models.iloc[0]
    cfg = nets.NetConfig.from_json(m["config"])
    params = nets.unflatten(cfg, m["weights"])
    lo_y, hi_y = float(m["scale_min"][-1]), float(m["scale_max"][-1])
    rng = (hi_y - lo_y) or 1.0
    pred = nets.predict(cfg, params, _stack(windows["xs"])) * rng + lo_y
    return pd.DataFrame({"seq": windows["seq"], "symbol": windows["symbol"], "model": "lstm",
                         "time": windows["time"], "trading_date": windows["trading_date"],
                         "actual": windows["y"].astype(float), "predicted": pred})


def score_intraday(models: DataFrame, scaled_windows: DataFrame,
                   chunk_windows: int = 200_000) -> DataFrame:
    """Forecast position-scaled intraday windows with each symbol's intraday network, in prices.

    Windows are scored in chunks of at most ``chunk_windows`` consecutive
    positions, each paired with a copy of its symbol's model row, so a busy
    symbol's test windows spread over many tasks.
    """
    ok = models.filter((F.col("status") == "ok") & (F.col("model") == "lstm"))
    windows = (scaled_windows.select("seq", "symbol", "pos", "time", "trading_date", "xs", "y")
               .withColumn("_chunk", F.floor(F.col("pos") / chunk_windows)))
    keys = windows.select(F.col("symbol").alias("symbol"), F.col("_chunk").alias("_chunk")).distinct()
    per_chunk = (keys.join(ok.select("symbol", "config", "weights", "scale_min", "scale_max"), "symbol"))
    return (spread_groups(windows.drop("pos"), "symbol", "_chunk").groupBy("symbol", "_chunk")
            .cogroup(spread_groups(per_chunk, "symbol", "_chunk").groupBy("symbol", "_chunk"))
            .applyInPandas(_score_intraday_group, SCORED_TICKS))
