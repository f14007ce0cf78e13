"""Streaming jobs.

* Sliding rankings: trips arrive as files; each closed 30-minute window
  (sliding every 5 minutes) appends its top routes exactly once.
* Clean trips: arriving feed lines pass on as clean in-grid trips through a
  file sink, whose commit log makes restarts neither lose nor repeat rows.
* Live report: after every trigger the 23-column report of the 30 minutes
  before the wall clock is rewritten.

Every job takes its sink and checkpoint folders as arguments; a restart with
the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.config import DEFAULT_GRID, LATENESS_SECONDS, SLIDE_MINUTES, TOP_K, WINDOW_MINUTES, Grid
from cabflow.functions.clock import elapsed_seconds, instant, parse_instant
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.report import routes_report
from cabflow.operators.routes import counts_for_key, rank_routes
from cabflow.operators.windows import live_bounds, trips_in_window
from cabflow.schema import COORD_KEY, REPORT_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from cabflow.sources.reports import read_report, write_report
from cabflow.streaming.sinks import read_batch_sink, start_batch_sink
from cabflow.session import session_conf
from cabflow.streaming.sliding import SINGLE_OPERATOR_WATERMARK, rank_emitted_windows, sliding_route_counts

_WINDOW_FIELDS = [
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
]
SLIDING_COUNTS_SCHEMA = T.StructType(
    [
        *_WINDOW_FIELDS,
        *[T.StructField(c, T.DoubleType(), True) for c in COORD_KEY],
        T.StructField("count", T.LongType(), False),
    ]
)
SLIDING_CELL_COUNTS_SCHEMA = T.StructType(
    [
        *_WINDOW_FIELDS,
        T.StructField("startcell", T.StringType(), True),
        T.StructField("endcell", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)
SLIDING_RANKING_SCHEMA = T.StructType(
    [
        *_WINDOW_FIELDS,
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("startcell", T.StringType(), True),
        T.StructField("endcell", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)
CLEAN_LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType(), True), *TRIP_SCHEMA.fields])


def _read_or_empty(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    try:
        return read_batch_sink(spark, sink, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no batch was ever written
            raise
        return spark.createDataFrame([], schema)


def run_sliding_route_counts(
    spark: SparkSession,
    trips: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "coords",
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
    lateness_seconds: int = LATENESS_SECONDS,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Append each closed window's route counts; returns the sink's rows."""
    counts = sliding_route_counts(trips, key, grid, minutes, slide, lateness_seconds)
    schema = SLIDING_COUNTS_SCHEMA if key == "coords" else SLIDING_CELL_COUNTS_SCHEMA
    out = counts.select(*schema.names)
    with session_conf(spark, SINGLE_OPERATOR_WATERMARK):
        start_batch_sink(out, sink, checkpoint).awaitTermination()
    return _read_or_empty(spark, sink, schema)


def run_sliding_top_routes(
    spark: SparkSession,
    trips: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "coords",
    k: int = TOP_K,
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
    lateness_seconds: int = LATENESS_SECONDS,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Append each closed window's top-k routes once; returns the sink's rows."""
    counts = sliding_route_counts(trips, key, grid, minutes, slide, lateness_seconds)
    with session_conf(spark, SINGLE_OPERATOR_WATERMARK):
        query = start_batch_sink(counts, sink, checkpoint, transform=lambda b: rank_emitted_windows(b, key, k))
        query.awaitTermination()
    return _read_or_empty(spark, sink, SLIDING_RANKING_SCHEMA)


def run_clean_trip_stream(spark: SparkSession, parsed_lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Pass arriving parsed lines on as clean in-grid trips into a Parquet file sink."""
    clean = clean_grid_trips(parsed_lines).select("line_id", *TRIP_COLUMNS)
    query = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.schema(CLEAN_LINE_SCHEMA).parquet(sink)


def live_report_writer(
    spark: SparkSession,
    trips_table: str,
    report_path: str,
    minutes: int = WINDOW_MINUTES,
    key: str = "coords",
    clock: str | dt.datetime | None = None,
    grid: Grid = DEFAULT_GRID,
    started_at: str | dt.datetime | None = None,
):
    """A ``foreachBatch`` function that stores the batch's trips and rewrites the live report.

    The window ends at ``clock`` (default: the wall clock at each trigger);
    the delay is the time since ``started_at`` (default: when this function
    was built), both truncated to whole seconds.

    Only trips that the window or a later one can hold are stored, per drop-off hour
    and batch, and a replayed batch replaces its own. The report opens just the folders of the
    hours that its window touches, so a trigger costs the same however long the stream has run.
    Folders ``dropoff_hour=<hours since 1970>`` before the window are never read again and may be deleted.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc)

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = parse_instant(clock or dt.datetime.now(dt.timezone.utc))
        bounds = live_bounds(minutes, now)
        recent = clean_grid_trips(batch, grid).where((F.col("pickup_datetime") >= bounds.start) & (F.col("dropoff_datetime") >= bounds.start))
        stored = recent.withColumns({"dropoff_hour": F.floor(F.unix_seconds("dropoff_datetime") / 3600), "batch_id": F.lit(batch_id)})
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dropoff_hour", "batch_id").parquet(trips_table)
        last = int(now.timestamp() // 3600)
        first = int((now.timestamp() - 60 * minutes) // 3600)
        hours = [_read_or_empty(spark, f"{trips_table}/dropoff_hour={hour}", TRIP_SCHEMA) for hour in range(first, last + 1)]
        window = trips_in_window(reduce(DataFrame.unionAll, hours), bounds)
        ranking = rank_routes(counts_for_key(window, key, grid), TOP_K, key)
        delay = elapsed_seconds(instant(started), instant(now))
        report = routes_report(ranking, bounds.start, bounds.end, delay)
        write_report(report, report_path)

    return handle


def run_live_report_stream(
    spark: SparkSession,
    trips: DataFrame,
    trips_table: str,
    report_path: str,
    checkpoint: str,
    minutes: int = WINDOW_MINUTES,
    key: str = "coords",
    clock: str | dt.datetime | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Run the live report stream (until the input is drained, unless ``processing_time``).

    Returns the report as last written.
    """
    handler = live_report_writer(spark, trips_table, report_path, minutes, key, clock)
    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time:
        return query
    query.awaitTermination()
    try:
        return read_report(spark, report_path)
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)

