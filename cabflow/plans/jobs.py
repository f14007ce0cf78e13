"""Batch jobs with files in and files out.

``run_report_job`` is the route report as a job a scheduler can submit:

1. stamp the job start into an audit file (``yyyy-MM-dd HH:mm:ss.SSS``);
2. read the headerless trip CSV with the fixed 17-column schema;
3. clean, grid-filter, window, count and rank the routes;
4. build the one-row report and compute the delay from the audit stamp;
5. overwrite a text file holding the report as one ``|``-separated line and
   overwrite the final CSV (header, ``NULL`` for missing values).

The one-row report is persisted between its two writes so the trips are not
scanned twice for it.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, TOP_K, WINDOW_MINUTES, Grid
from cabflow.functions.clock import elapsed_seconds, instant
from cabflow.functions.parsing import fraction_timestamp
from cabflow.operators.report import routes_report
from cabflow.operators.requests import report_requests_job, spread_request_reports
from cabflow.operators.routes import counts_for_key, rank_routes
from cabflow.plans.flagship import windowed_trips
from cabflow.session import apply_recommended_conf
from cabflow.sources.reports import (
    append_report,
    read_report,
    read_report_history,
    read_run_audit,
    write_report,
    write_report_text,
    write_run_audit,
)
from cabflow.sources.trips import read_trip_feed

Instant = str | dt.datetime | None


def run_report_job(
    spark: SparkSession,
    input_path: str,
    audit_path: str,
    text_path: str | None,
    output_path: str,
    started_at: Instant = None,
    report_at: Instant = None,
    live_flag: str | None = "N",
    as_of: Instant = None,
    key: str = "coords",
    minutes: int = WINDOW_MINUTES,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Run the route report from a raw trip CSV to the final report CSV.

    Live mode is chosen only by ``live_flag == "Y"``; its window ends at
    ``as_of`` (default: now).  ``started_at`` and ``report_at`` default to the
    wall clock.  Returns the final report as read back from ``output_path``.
    """
    write_run_audit(spark, audit_path, started_at)
    trips = read_trip_feed(spark, input_path)
    w = windowed_trips(trips, grid, live_flag, minutes, as_of, tail_search=False)
    ranking = rank_routes(counts_for_key(w.trips, key, grid), TOP_K, key)
    audit = read_run_audit(spark, audit_path).agg(F.max("JobStartTime").alias("t0")).first()["t0"]
    started = fraction_timestamp(F.lit(audit))
    delay = elapsed_seconds(started, instant(report_at))
    report = routes_report(ranking, w.bounds.start, w.bounds.end, delay).persist()
    try:
        if text_path:
            write_report_text(report, text_path)
        write_report(report, output_path)
    finally:
        report.unpersist()
    return read_report(spark, output_path)


def append_report_history(
    spark: SparkSession,
    requests: DataFrame,
    trips: DataFrame,
    history_path: str,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Append one tagged 23-column report per eligible request to ``history_path``.

    Requests asking for the ten-slot report (``top_k`` 10 or null) are
    answered together in one distributed plan and appended in one write;
    files written by earlier runs are never touched.  Returns the whole
    history folder as read back.
    """
    eligible = requests.where(F.coalesce(F.col("top_k"), F.lit(TOP_K)) == TOP_K)
    answers = report_requests_job(eligible, trips, grid)
    append_report(spread_request_reports(answers), history_path)
    return read_report_history(spark, history_path)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: ``python -m cabflow.plans.jobs INPUT AUDIT TEXT OUTPUT``."""
    parser = argparse.ArgumentParser(description="Top routes report over a raw trip CSV.")
    parser.add_argument("input_path")
    parser.add_argument("audit_path")
    parser.add_argument("text_path")
    parser.add_argument("output_path")
    parser.add_argument("--started-at", default=None)
    parser.add_argument("--live-flag", default="N")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--key", default="coords", choices=["coords", "cell"])
    parser.add_argument("--minutes", type=int, default=WINDOW_MINUTES)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cabflow-report").getOrCreate()
    apply_recommended_conf(spark)
    started = args.started_at or dt.datetime.now(dt.timezone.utc)
    run_report_job(
        spark,
        args.input_path,
        args.audit_path,
        args.text_path,
        args.output_path,
        started_at=started,
        live_flag=args.live_flag,
        as_of=args.as_of,
        key=args.key,
        minutes=args.minutes,
    )


if __name__ == "__main__":
    main()
