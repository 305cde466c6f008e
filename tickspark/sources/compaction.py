"""Few large files in place of the many small ones that continuous loading leaves.

Rows are copied from the table that is loaded to a compact one; nothing is
taken away from the first, so a run may stop at any point and be repeated.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.sinks import read_if_stored

FILE_BYTES = 128 << 20


def files_by_date(table: DataFrame) -> DataFrame:
    """Data files, bytes, rows, and the oldest and newest file of each ``trading_date``; no data column is read.

    A file is counted at its first row, so rows are grouped by date only, not by the path of their file.
    """
    first, m = F.col("_metadata.row_index") == 0, "_metadata.file_"
    return table.groupBy("trading_date").agg(
        F.count_if(first).alias("files"), F.sum(F.when(first, F.col(f"{m}size"))).alias("bytes"),
        F.count(F.lit(1)).alias("rows"), F.min(F.when(first, F.col(f"{m}modification_time"))).alias("oldest"),
        F.max(F.when(first, F.col(f"{m}modification_time"))).alias("newest"))


def outdated(loaded: DataFrame, compact: DataFrame | None) -> DataFrame:
    """Dates whose compact copy is missing, older than a loaded file or of another length, with the files they get."""
    dates = files_by_date(loaded).withColumn(
        "pieces", F.least("files", F.ceil(F.col("bytes") / FILE_BYTES)).cast("int"))
    if compact is not None:
        done = files_by_date(compact).select("trading_date", F.col("rows").alias("copied"), "oldest")
        dates = dates.drop("oldest").join(done, "trading_date", "left").filter(
            "copied IS NULL OR copied <> rows OR newest > oldest")
    return dates.select("trading_date", "pieces")


def one_file_each(rows: DataFrame, pieces: dict[date, int]) -> DataFrame:
    """The rows of the given dates, each date's in as many partitions of its own as it has ``pieces``.

    Files are numbered over all dates, so that no task gets, and has to sort, the rows of two.
    """
    first = dict(zip(pieces, accumulate(pieces.values(), initial=0)))
    of_date = lambda numbers: F.create_map(*[F.lit(v) for day in numbers.items() for v in day])[F.col("trading_date")]
    # A busy symbol's hours spread over the pieces of its date.
    piece = F.pmod(F.xxhash64("symbol", F.date_trunc("hour", "time")), of_date(pieces))
    return rows.filter(F.col("trading_date").isin(list(pieces))).repartitionById(
        sum(pieces.values()), (of_date(first) + piece).cast("int"))


def compact(spark: SparkSession, loaded: str, out: str) -> None:
    """Bring the compact copy under ``out`` of the table under ``loaded`` up to date.

    A date's rows lie in one file, or in about one for each 128 MB, sorted by
    symbol and time.  Dates that are up to date are left alone.  The list of
    the others goes through the driver: it has one entry for each calendar day.
    """
    table = spark.read.parquet(loaded)
    due = {r.trading_date: r.pieces for r in outdated(table, read_if_stored(spark, out)).collect()}
    if not due:
        return
    rows = one_file_each(table, due).sortWithinPartitions("trading_date", "symbol", "time")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trading_date").parquet(out))


def compaction_report(loaded: DataFrame, compact: DataFrame) -> DataFrame:
    """Per date, what the compact table holds, and its number of files beside that of the loaded table."""
    held = compact.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("ticks"), F.count("latest_price").alias("priced"),
        F.count_distinct("symbol").alias("symbols"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    before, after = [files_by_date(t).select("trading_date", F.col("files").alias(name))
                     for t, name in ((loaded, "files_before"), (compact, "files_after"))]
    return held.join(before, "trading_date").join(after, "trading_date")
