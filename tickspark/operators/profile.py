"""Data-quality profiles of the tick table and of the capture log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.sequential import last_non_null, previous_value, time_bucket


def dataset_profile(ticks: DataFrame) -> DataFrame:
    """One row: rows, symbols, days, time range, missing prices and rows per symbol-day."""
    return (ticks.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("symbol").alias("symbols"),
                      F.count_distinct("trading_date").alias("days"),
                      F.min("time").alias("first_time"),
                      F.max("time").alias("last_time"),
                      F.count_if(F.col("latest_price").isNull()).alias("missing_prices"))
            .withColumn("rows_per_symbol_day",
                        F.try_divide(F.col("rows").cast("double"),
                                     (F.col("symbols") * F.col("days")).cast("double"))))


def symbol_coverage(ticks: DataFrame) -> DataFrame:
    """Per symbol: snapshots, distinct days, snapshots per day, time range, price range."""
    return (ticks.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_distinct("trading_date").alias("days"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"),
                 F.min("latest_price").alias("min_price"),
                 F.max("latest_price").alias("max_price"))
            .withColumn("per_day", F.try_divide(F.col("snapshots").cast("double"),
                                                F.col("days").cast("double")))
            .select("symbol", "snapshots", "days", "per_day", "first_time", "last_time",
                    "min_price", "max_price"))


def coverage_tiers(coverage: DataFrame, bounds: tuple[int, int] = (5000, 10000)) -> DataFrame:
    """Symbols with fewer than ``bounds[0]``, between, and at least ``bounds[1]`` snapshots."""
    lo, hi = bounds
    s = F.col("snapshots")
    return coverage.agg(F.count_if(s < lo).alias("under"),
                        F.count_if((s >= lo) & (s < hi)).alias("middle"),
                        F.count_if(s >= hi).alias("over"))


def top_by_coverage(coverage: DataFrame, n_snapshots: int = 20, n_days: int = 10) -> DataFrame:
    """Busiest symbols by snapshots (top ``n_snapshots``) and by days (top ``n_days``)."""
    parts = []
    for measure, n in (("snapshots", n_snapshots), ("days", n_days)):
        top = coverage.select("symbol", F.col(measure).alias("value")).orderBy(
            F.desc("value"), F.asc("symbol")).limit(n)
        parts.append(top.select(
            F.lit(measure).alias("measure"),
            F.row_number().over(Window.orderBy(F.desc("value"), F.asc("symbol"))).cast("int")
            .alias("rank"), "symbol", "value"))
    return parts[0].unionByName(parts[1])


def page_repeats(pages: DataFrame) -> DataFrame:
    """Per stored page: whether its HTML equals the previous page's (by capture time, then id).

    Pages are compared by a SHA-256 digest and ordered within each capture
    hour; the previous hour's last digest covers the first page of an hour.
    """
    digests = pages.select("page_id", "captured_at", F.sha2("html", 256).alias("digest"))
    prev = previous_value(digests, [], ["captured_at", "page_id"], time_bucket("captured_at"), "digest",
                          "_prev")
    return prev.select("page_id", F.coalesce(F.col("digest") == F.col("_prev"), F.lit(False))
                       .alias("repeat"))


def exact_percentiles(values: DataFrame, value: str, shares: list[float]) -> DataFrame:
    """One row with the exact percentiles ``p0``, ``p1``, ... of a column, as linear interpolation gives them.

    Equal values are counted first.  The counts are added up within each whole
    unit of the value and over the units, so no task holds all values.
    """
    counts = (values.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n"))
              .withColumn("unit", F.floor("v")))
    before = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = counts.groupBy("unit").agg(F.sum("n").alias("_n")).select(
        "unit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("start"), F.sum("_n").over(Window.partitionBy()).alias("all"))
    upto = F.sum("n").over(Window.partitionBy("unit").orderBy("v"))
    placed = counts.withColumn("upto", upto).join(units, "unit").withColumn("upto", F.col("upto") + F.col("start"))

    def at(rank):
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("v")))

    def percentile(share):
        rank = (F.col("all") - 1) * share
        part = F.max(rank - F.floor(rank))
        return F.when(part == 0, at(F.floor(rank))).otherwise((1 - part) * at(F.floor(rank)) + part * at(F.ceil(rank)))

    return placed.agg(*[percentile(s).alias(f"p{i}") for i, s in enumerate(shares)])


def collection_quality(capture_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Capture success, failure, rejection and duplicate rates and latency percentiles."""
    repeats = page_repeats(pages)
    log = capture_log.join(repeats, "page_id", "left")
    latency = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    st = F.col("status")
    out = log.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(st == "ok").alias("ok"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st == "rejected").alias("rejected"),
        F.count_if((st == "ok") & F.coalesce(F.col("repeat"), F.lit(False))).alias("duplicates"),
        F.avg(latency).alias("latency_mean"))
    out = out.unionByName(exact_percentiles(capture_log.select(latency.alias("latency")), "latency", [0.5, 0.95, 0.99]),
                          allowMissingColumns=True)
    out = out.agg(*[F.max(c).alias(c) for c in out.columns])
    def rate(part, whole):
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    return out.select(
        "attempts", "ok", "failed", "rejected", "duplicates",
        rate("ok", "attempts").alias("success_rate"),
        rate("failed", "attempts").alias("failure_rate"),
        rate("rejected", "attempts").alias("rejection_rate"),
        rate("duplicates", "ok").alias("duplicate_rate"),
        "latency_mean",
        F.col("p0").alias("latency_p50"), F.col("p1").alias("latency_p95"), F.col("p2").alias("latency_p99"))


def collection_outages(capture_log: DataFrame) -> DataFrame:
    """Every unbroken run of unsuccessful captures, with its length and causes.

    The attempts of a run share the ``ok`` attempt that ends it; it is looked
    up within each hour, and across hours from one row per hour.  A run at the
    end of the log has no end yet.
    """
    ok = F.col("status").eqNullSafe("ok")
    log = (capture_log.select("cycle_id", "started_at", "status", "error",
                              F.when(ok, F.struct("started_at", "cycle_id")).alias("_ok"),
                              (-F.unix_micros("started_at")).alias("_back"), (-F.col("cycle_id")).alias("_back_id"))
           .withColumn("_hour", -F.unix_micros(time_bucket("started_at"))))
    runs = last_non_null(log, [], ["_back", "_back_id"], "_hour", "_ok", "_next").filter(~ok)
    first = F.min(F.struct("started_at", "cycle_id"))
    found = runs.groupBy("_next").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.sort_array(F.collect_set("error")).alias("errors"))
    start, end = F.col("_first.started_at"), F.col("_next.started_at")
    return found.select(F.col("_first.cycle_id").alias("first_cycle_id"), start.alias("outage_start"),
                        end.alias("outage_end"),
                        ((F.unix_micros(end) - F.unix_micros(start)) / 1e6).alias("seconds"),
                        "attempts", "failed", "rejected", "errors")


def collection_uptime(capture_log: DataFrame) -> DataFrame:
    """Share of the time between the first and the last capture that lies outside outages.

    ``uptime`` is NULL if the log spans no time.
    """
    outages = collection_outages(capture_log)
    rows = (capture_log.select("started_at")
            .unionByName(outages.select("outage_start", "outage_end", "seconds"), allowMissingColumns=True))
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1e6
    open_since = F.max(F.when(F.col("outage_end").isNull(), F.col("outage_start")))
    totals = rows.agg(F.min("started_at").alias("first_attempt"), F.max("started_at").alias("last_attempt"),
                      F.count("outage_start").alias("outages"), F.sum("seconds").alias("_ended"),
                      open_since.alias("_open"))
    down = F.coalesce("_ended", F.lit(0.0)) + F.coalesce(seconds(F.col("_open"), F.col("last_attempt")), F.lit(0.0))
    whole = seconds(F.col("first_attempt"), F.col("last_attempt"))
    return totals.select("first_attempt", "last_attempt", "outages", down.alias("seconds_down"),
                         (1 - F.try_divide(down, whole)).alias("uptime"))
