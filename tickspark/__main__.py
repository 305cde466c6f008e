"""Run one job over a folder of tables and store its result.

    spark-submit --py-files tickspark.zip -m tickspark run daily_bars \\
        --tables s3://bucket/tables --out s3://bucket/reports/daily_bars

    python -m tickspark forecast --tables s3://bucket/tables --out s3://bucket/forecasts \\
        --date 2025-05-05 --top 10

    python -m tickspark store backfill --tables s3://bucket/tables --out s3://bucket/market

    python -m tickspark live --pages s3://bucket/captured --html --out s3://bucket/market \\
        --predictions s3://bucket/forecasts/predictions

    python -m tickspark list

``run`` reads the tables the job needs from ``--tables`` (``<name>.parquet``
each), runs it and writes the result to ``--out`` as Parquet (default), CSV
with a header, or JSON lines.  ``forecast`` runs the daily forecast for a date
and stores its models, predictions and reports under ``--out``, where the next
run finds them; ``--symbol`` or ``--top`` narrow it and ``--retrain`` fits all
models anew.  ``store`` runs a job that keeps tables under ``--out``, such as the
tick table; running it again adds nothing twice.  ``live`` follows a folder of
captured pages, Parquet or saved HTML files, until it is stopped.  The session is the one ``spark-submit`` builds,
so cluster settings (shuffle partitions, checkpoint folder, executors) come
from the submit configuration; the web UI is kept off.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickspark.plans import evaluation, forecasting, indicators, ingest, market, predictions, series, storing
from tickspark.plans.defaults import RUN_DATE
from tickspark.session import use_utc
from tickspark.streaming import jobs as streams

PLAN_MODULES = (market, series, evaluation, predictions, ingest, forecasting, indicators)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the plan modules callable as ``(spark, base)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "base"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return dict(sorted(found.items()))


def write(df: DataFrame, out: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(out)
    elif fmt == "json":
        writer.json(out)
    else:
        writer.parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where the result is written")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    daily = sub.add_parser("forecast", help="run the daily forecast and store its models and predictions")
    daily.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    daily.add_argument("--out", required=True, help="folder of the stored models, predictions and reports")
    daily.add_argument("--date", type=dt.date.fromisoformat, default=RUN_DATE, help="day the run is for")
    daily.add_argument("--symbol", help="forecast this symbol only")
    daily.add_argument("--top", type=int, help="forecast the symbols with the largest last daily volume only")
    daily.add_argument("--retrain", action="store_true", help="fit all models, also those that are stored")
    keep = sub.add_parser("store", help="run a job that keeps tables")
    keep.add_argument("job", choices=storing.JOBS)
    keep.add_argument("--tables", required=True, help="folder holding <table>.parquet, or the saved pages")
    keep.add_argument("--out", required=True, help="folder of the kept tables")
    live = sub.add_parser("live", help="store captured pages as they arrive and keep a market snapshot")
    live.add_argument("--pages", required=True, help="folder in which pages arrive")
    live.add_argument("--html", action="store_true", help="pages are saved HTML files, not Parquet")
    live.add_argument("--predictions", required=True, help="prediction table, read again with every batch")
    live.add_argument("--out", required=True, help="folder of the tick table, rejects, snapshot and checkpoint")
    live.add_argument("--once", action="store_true", help="stop when all pages present are stored")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        for name, fn in known.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        for name, fn in storing.JOBS.items():
            print(f"store {name:22s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    job = args.job if args.command in ("run", "store") else args.command
    if args.command == "run" and job not in known:
        parser.error(f"unknown job {job!r}; see 'list'")
    spark = use_utc(SparkSession.builder.appName(f"tickspark-{job}")
                    .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "forecast":
        forecasting.run_daily_forecast(spark, args.tables, args.out, as_of=f"{args.date} 00:00:00",
                                       run_date=args.date, symbol=args.symbol, top=args.top, retrain=args.retrain)
        return 0
    if args.command == "store":
        storing.JOBS[args.job](spark, args.tables, args.out)
        return 0
    if args.command == "live":
        read = streams.read_html_stream if args.html else streams.read_page_stream
        streams.live_stream(read(spark, args.pages), args.predictions, args.out, f"{args.out}/checkpoint",
                            available_now=args.once).awaitTermination()
        return 0
    write(known[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
