"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
PCT = T.DecimalType(10, 4)
CONF = T.DecimalType(5, 4)

# Price columns of a tick, in board order.
PRICE_COLUMNS = ["latest_price", "prev_close", "change_abs", "high", "low", "avg_price"]

TICK_COLUMNS = [
    "time", "symbol", "name", "latest_price", "prev_close", "change_abs", "change_pct",
    "change_direction", "high", "low", "avg_price", "volume", "trade_time", "seq", "trading_date",
]

TICKS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("latest_price", PRICE),
    T.StructField("prev_close", PRICE),
    T.StructField("change_abs", PRICE),
    T.StructField("change_pct", PCT),
    T.StructField("change_direction", T.StringType()),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("avg_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_time", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("trading_date", T.DateType()),
])

BOARD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("html", T.StringType(), False),
])

# Whole files as Spark reads them.
SAVED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TICK_EXPORT_COLUMNS = [
    "time", "symbol", "name", "latest_price", "prev_close", "change_abs", "change_pct",
    "change_direction", "high", "low", "volume", "avg_price", "trade_time",
]

TICK_EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in TICK_EXPORT_COLUMNS])

PREDICTION_PRICES = ["current_price", "lstm_pred", "rnn_pred", "prophet_pred", "ensemble_pred",
                     "predicted_close"]
PREDICTION_CONFIDENCES = ["lstm_confidence", "rnn_confidence", "prophet_confidence",
                          "ensemble_confidence"]

PREDICTIONS = T.StructType(
    [T.StructField("symbol", T.StringType(), False), T.StructField("trading_date", T.DateType(), False)]
    + [T.StructField(c, PRICE) for c in PREDICTION_PRICES]
    + [T.StructField(c, CONF) for c in PREDICTION_CONFIDENCES]
    + [T.StructField("signal", T.StringType()), T.StructField("model_version", T.StringType()),
       T.StructField("prediction_time", T.TimestampType())]
)

HISTORY = T.ArrayType(T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
]))

MODELS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("config", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("scale_min", T.ArrayType(T.DoubleType())),
    T.StructField("scale_max", T.ArrayType(T.DoubleType())),
    T.StructField("history", HISTORY),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Model labels in the order that breaks ties between equally good models.
MODEL_ORDER = ["lstm", "rnn", "prophet"]
