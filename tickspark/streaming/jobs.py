"""Streaming versions of the live path.

* :func:`ingest_stream` appends the rows of newly arriving board pages to the
  tick table and records what it rejects.  A page is known by what is stored
  of it, so no state grows with the number of pages.
* :func:`live_stream` does the same and keeps a snapshot of the market: the
  newest board row of every symbol beside its current prediction.
* :func:`market_update_stream` keeps the newest quote per symbol as streaming
  state (one row per symbol, so no watermark is needed and a late, older tick
  can never replace a newer one) and, per micro-batch, joins the newest
  prediction re-read from the prediction table and rewrites a snapshot table.
* :func:`candle_stream` keeps five-minute price candles; late ticks correct the
  candles stored before.
* :func:`enriched_stream` attaches the fresh prediction of each board row's
  symbol as of the capture's local date, re-reading predictions every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.functions import local_date
from tickspark.operators import candles as K
from tickspark.operators import predictions as P
from tickspark.operators.sequential import order_struct
from tickspark.schemas import BOARD_PAGES, SAVED_FILES, TICKS
from tickspark.session import EXCHANGE_TZ, spread_groups, use_utc
from tickspark.sources import board as B
from tickspark.sources.sinks import overwrite_partitions, read_if_stored
from tickspark.sources.store import append_new, store_board

DEFAULT_PERIOD = "10 seconds"


def _trigger(writer, available_now: bool, period: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)


def read_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Board pages arriving as Parquet files under ``path``."""
    use_utc(spark)
    reader = spark.readStream.schema(BOARD_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_html_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Board pages saved as HTML files under ``path``, each file whole; a file saved anew is another page."""
    use_utc(spark)
    reader = spark.readStream.format("binaryFile").schema(SAVED_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return B.as_pages(reader.load(path))


def ingest_stream(pages: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                  period: str = DEFAULT_PERIOD, tz: str = EXCHANGE_TZ) -> StreamingQuery:
    """Store arriving pages under ``root`` as :func:`tickspark.sources.store.store_board` does.

    Pages without a board are recorded and do not stop the stream.  A batch
    that is repeated after a stop adds only what is missing.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        parsed = B.sort_out_pages(spread_groups(batch, "page_id"), tz).persist()
        store_board(parsed, root)
        parsed.unpersist()

    writer = pages.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, period).start()


MARKET_ORDER = ["time", "page_id", "row_pos"]
MARKET_VALUES = ["name", "latest_price", "change_pct", "change_direction", "volume"]


def newest_board_rows(rows: DataFrame) -> DataFrame:
    """The newest board row of every symbol, NULL values included; symbols are trimmed and upper-cased."""
    cleaned = rows.withColumn("symbol", F.upper(F.trim("symbol"))).filter("symbol <> ''")
    return (cleaned.groupBy("symbol")
            .agg(F.max_by(F.struct(*MARKET_ORDER, *MARKET_VALUES), order_struct(*MARKET_ORDER)).alias("r"))
            .select("symbol", "r.*"))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The market snapshot under ``root``, or None before the first batch.

    The table holds the last two versions, and each row of the older one is
    outdone by the newer.
    """
    stored = read_if_stored(spark, f"{root}/snapshot")
    if stored is None:
        return None
    columns = [c for c in stored.columns if c not in ("symbol", "version")]
    return (stored.groupBy("symbol")
            .agg(F.max_by(F.struct(*columns), order_struct(*MARKET_ORDER, "renewed_at")).alias("r"))
            .select("symbol", "r.*"))


def renew_snapshot(rows: DataFrame, predictions: DataFrame, root: str, batch_id: int, tz: str = EXCHANGE_TZ) -> None:
    """Add newly captured rows to the snapshot and look all its predictions up again.

    Batches take turns in writing two versions, so a stop while one is written
    leaves the other.  The newest row wins in any order of arrival, and adding
    a batch twice changes nothing.
    """
    before, now = read_snapshot(rows.sparkSession, root), newest_board_rows(rows)
    if before is not None:
        now = newest_board_rows(now.unionByName(before.select(*now.columns)))
    priced = P.with_fresh_prediction(now.withColumn("today", local_date("time", tz)), predictions, "symbol", "today")
    overwrite_partitions(priced.drop("today").withColumn("renewed_at", F.current_timestamp())
                         .withColumn("version", F.lit(batch_id % 2)), f"{root}/snapshot", "version")


def live_stream(pages: DataFrame, predictions_path: str, root: str, checkpoint: str, available_now: bool = False,
                period: str = DEFAULT_PERIOD, tz: str = EXCHANGE_TZ) -> StreamingQuery:
    """The whole live path: store arriving pages and keep the market snapshot under ``root`` current."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        parsed = B.sort_out_pages(spread_groups(batch, "page_id"), tz).persist()
        store_board(parsed, root)
        renew_snapshot(parsed.filter("reject_reason IS NULL"), batch.sparkSession.read.parquet(predictions_path),
                       root, batch_id, tz)
        parsed.unpersist()

    writer = pages.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, period).start()


QUOTE_FIELDS = ["time", "latest_price", "change_pct", "change_direction", "volume", "seq"]
SNAPSHOT_COLUMNS = ["symbol", "time", "latest_price", "change_pct", "change_direction", "volume",
                    "seq", "predicted_close", "signal", "ensemble_confidence", "pred_trading_date"]


def read_tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def snapshot(latest: DataFrame, predictions: DataFrame) -> DataFrame:
    """Latest quote per symbol beside its newest prediction (NULLs when it has none)."""
    newest = P.latest_predictions(predictions).select(
        "symbol", "predicted_close", "signal", "ensemble_confidence",
        F.col("trading_date").alias("pred_trading_date"))
    return latest.join(newest, "symbol", "left").select(*SNAPSHOT_COLUMNS)


def market_update_stream(ticks: DataFrame, predictions_path: str, snapshot_path: str,
                         checkpoint: str, available_now: bool = False,
                         period: str = DEFAULT_PERIOD) -> StreamingQuery:
    """Keep the per-symbol latest quote and newest prediction current as ticks stream in."""
    latest = (ticks.groupBy("symbol")
              .agg(F.max_by(F.struct(*QUOTE_FIELDS), order_struct("time", "seq")).alias("q"))
              .select("symbol", "q.*"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        preds = spark.read.parquet(predictions_path)
        snapshot(batch, preds).write.mode("overwrite").parquet(snapshot_path)

    writer = (latest.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


def read_candles(spark: SparkSession, path: str) -> DataFrame | None:
    """The candles stored by :func:`candle_stream`, or None before the first batch."""
    stored = read_if_stored(spark, path)
    return None if stored is None else K.candles(K.merge_parts(stored, "trading_date"))


def renew_candles(ticks: DataFrame, path: str, batch_id: int, tz: str = EXCHANGE_TZ) -> None:
    """Merge new ticks into the stored candle parts of their days.

    A day is written beside its newest version, in place of an older one, so a
    stop while it is written loses nothing.  Readers merge both versions.  Only
    the days of the new ticks are read.  Their list goes through the driver: it
    has one entry for each calendar day.
    """
    new, stored = K.candle_parts(ticks, tz).persist(), read_if_stored(ticks.sparkSession, path)
    merged = new.withColumn("version", F.lit(0))
    if stored is not None:
        days = [r[0] for r in new.select("trading_date").distinct().dropna().collect()]
        held = stored.filter(F.col("trading_date").isin(days))
        newest = held.groupBy("trading_date").agg(F.max_by("version", "batch_id").alias("newest"))
        merged = (K.merge_parts(new.unionByName(held.select(*new.columns)), "trading_date")
                  .join(newest, "trading_date", "left")
                  .withColumn("version", F.coalesce(1 - F.col("newest"), F.lit(0))).drop("newest"))
    (merged.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "trading_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trading_date", "version").parquet(path))
    new.unpersist()


def candle_stream(ticks: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  period: str = DEFAULT_PERIOD, tz: str = EXCHANGE_TZ) -> StreamingQuery:
    """Keep five-minute candles under ``path`` current as ticks stream in, however late or often they arrive."""
    writer = (ticks.writeStream.foreachBatch(lambda batch, batch_id: renew_candles(batch, path, batch_id, tz))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, period).start()


ENRICHED_COLUMNS = ["page_id", "row_pos", "lookup_key", "prediction", "prediction_text"]


def enrich_rows(rows: DataFrame, predictions: DataFrame, days: int = 7,
                tz: str = EXCHANGE_TZ) -> DataFrame:
    """Board rows with the fresh prediction of their symbol as of the capture's local date."""
    keyed = rows.select("page_id", "row_pos",
                        F.when(F.col("row_id") != "", F.col("row_id")).otherwise(F.col("symbol"))
                        .alias("lookup_key"),
                        local_date("captured_at", tz).alias("today"))
    return P.with_fresh_prediction(keyed, predictions, "lookup_key", "today", days).select(
        "page_id", "row_pos", "lookup_key", "prediction", P.display_text("prediction").alias("prediction_text"),
        F.col("today").alias("trading_date"))


def enriched_stream(pages: DataFrame, predictions_path: str, sink: str, checkpoint: str,
                    available_now: bool = False, period: str = DEFAULT_PERIOD,
                    tz: str = EXCHANGE_TZ) -> StreamingQuery:
    """Attach fresh predictions to every newly captured board row.

    Each micro-batch re-reads the prediction table and appends the rows that
    ``sink`` doesn't hold yet on their capture's date, so neither a repeated
    batch nor a page delivered twice adds a row.
    """
    rows = B.extract_board_rows(spread_groups(pages, "page_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        predictions = batch.sparkSession.read.parquet(predictions_path)
        dated = enrich_rows(batch, predictions, tz=tz).dropDuplicates(["page_id", "row_pos"]).persist()
        append_new(dated, sink, ["page_id", "row_pos"], ["page_id", "row_pos"])
        dated.unpersist()

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, period).start()
