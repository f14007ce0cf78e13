"""Queries over a folder of the project's Parquet tables.

Each function takes a session and the folder holding ``taxi_trips``,
``trip_lines``, ``grid_cells``, ``report_requests`` and ``report_lines``
and returns a DataFrame.  Queries that write (quarantine tables, exports,
reports) write under a fresh folder below ``spark.checkpoint.dir`` and
return what they read back.

Report queries need a job start and a report instant; the fixed instants
below keep their output reproducible.  Live queries use a fixed clock
instant inside the data's time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import cleaning, fares, grid as grid_ops, lateness, requests, sketches, stands, taxis, validation
from cabflow.operators.report import report_line
from cabflow.operators.routes import route_counts as count_routes
from cabflow.plans import flagship
from cabflow.plans.jobs import append_report_history as append_history
from cabflow.session import work_path
from cabflow.sources import reports as report_io
from cabflow.sources import route_totals
from cabflow.sources import tables
from cabflow.sources import trip_store
from cabflow.sources import trips as trip_io
from cabflow.streaming import jobs as stream_jobs
from cabflow.streaming import sources as stream_sources

# Job start and report instant of the registered report queries (delay 2 s).
JOB_STARTED_AT = "2013-01-01 12:30:00.900"
REPORT_AT = "2013-01-01 12:30:02.100"
# Clock instant of the registered live queries.
LIVE_AS_OF = "2013-03-12 19:00:00"


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return tables.taxi_trips(spark, base)


def clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips passing the nine cleaning tests."""
    return cleaning.clean_trips(_trips(spark, base))


def clean_grid_trips(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips with both ends inside the grid."""
    return cleaning.clean_grid_trips(_trips(spark, base))


def rejected_trips(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rejected trips with their reason, and return the quarantine table."""
    path = work_path(spark, "rejected_trips")
    cleaning.rejected_trips(_trips(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rule_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """For each cleaning and grid rule on its own, the rows failing it."""
    return cleaning.rule_failure_counts(_trips(spark, base))


def cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows surviving each stage of the report, with the replay bounds, as one row."""
    return flagship.cleaning_funnel(_trips(spark, base))


def replay_window(spark: SparkSession, base: str) -> DataFrame:
    """The replay window's bounds, found by the tail search of the flagship."""
    return flagship.windowed_trips(_trips(spark, base)).bounds.frame(spark)


def replay_window_trips(spark: SparkSession, base: str) -> DataFrame:
    """Clean in-grid trips with both times inside the replay window."""
    return flagship.windowed_trips(_trips(spark, base)).trips


def assign_cells(spark: SparkSession, base: str) -> DataFrame:
    """Clean in-grid trips with arithmetic start and end cell labels."""
    return grid_ops.assign_cells(cleaning.clean_grid_trips(_trips(spark, base)))


def cells_from_grid_map(spark: SparkSession, base: str) -> DataFrame:
    """Clean in-grid trips labelled with the grid-map cells holding their ends."""
    clean = cleaning.clean_grid_trips(_trips(spark, base))
    return grid_ops.cells_from_grid_map(clean, tables.grid_cells(spark, base))


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trips per exact directed route in the replay window, labelled."""
    return flagship.window_route_counts(_trips(spark, base), key="coords")


def cell_route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trips per directed cell pair in the replay window."""
    return flagship.window_route_counts(_trips(spark, base), key="cell")


def top_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent exact routes of the replay window."""
    return flagship.top_routes(_trips(spark, base))


def top_cell_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent grid-cell routes of the replay window."""
    return flagship.top_routes(_trips(spark, base), key="cell")


def live_top_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent exact routes of the 30 minutes before a clock instant."""
    return flagship.top_routes(_trips(spark, base), live_flag="Y", as_of=LIVE_AS_OF)


def live_top_cell_routes(spark: SparkSession, base: str, as_of: str = "2013-03-13 12:00:00") -> DataFrame:
    """The ten most frequent grid-cell routes of the 30 minutes before a clock instant."""
    return flagship.top_routes(_trips(spark, base), live_flag="Y", as_of=as_of, key="cell")


def routes_report(spark: SparkSession, base: str) -> DataFrame:
    """The one-row 23-column report of the exact-route ranking."""
    return flagship.routes_report_of(_trips(spark, base), JOB_STARTED_AT, REPORT_AT)


def cell_routes_report(spark: SparkSession, base: str) -> DataFrame:
    """The one-row 23-column report of the grid-cell ranking."""
    return flagship.routes_report_of(_trips(spark, base), JOB_STARTED_AT, REPORT_AT, key="cell")


def ranking_slots(spark: SparkSession, base: str) -> DataFrame:
    """How many of the ten report slots the ranking fills and how many stay empty."""
    return flagship.slots_of(_trips(spark, base))


def top_routes_all_time(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent exact routes over all clean in-grid trips."""
    return flagship.top_routes_all_time(_trips(spark, base))


def top_cell_routes_all_time(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent grid-cell routes over all clean in-grid trips."""
    return flagship.top_routes_all_time(_trips(spark, base), key="cell")


def top_routes_every_window(spark: SparkSession, base: str) -> DataFrame:
    """Backfill: the top exact routes of every 30-minute window sliding every 5 minutes."""
    return flagship.top_routes_every_window(_trips(spark, base))


def top_cell_routes_every_window(spark: SparkSession, base: str) -> DataFrame:
    """Backfill: the top grid-cell routes of every sliding window."""
    return flagship.top_routes_every_window(_trips(spark, base), key="cell")


def approx_top_routes_all_time(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top exact routes over all clean in-grid trips, from sketches."""
    return sketches.approx_top_routes_all_time(_trips(spark, base))


def approx_top_cell_routes_all_time(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top grid-cell routes over all clean in-grid trips, from sketches."""
    return sketches.approx_top_routes_all_time(_trips(spark, base), key="cell")


def approx_distinct_routes_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sliding window: trips and the estimated number of distinct exact routes."""
    return sketches.approx_distinct_routes_per_window(_trips(spark, base))


def report_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per report request: its parsed audit start and the elapsed whole seconds."""
    return requests.report_delay(tables.report_requests(spark, base))


def report_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """One report per request, each with its own mode, window, depth and route key."""
    return requests.report_requests_job(tables.report_requests(spark, base), _trips(spark, base))


def append_report_history(spark: SparkSession, base: str) -> DataFrame:
    """Append one tagged report per ten-slot request to a history folder; read it back."""
    path = work_path(spark, "report_history")
    return append_history(spark, tables.report_requests(spark, base), _trips(spark, base), path)


def write_report_text(spark: SparkSession, base: str) -> DataFrame:
    """Write the replay report's text line and return the file's content."""
    path = work_path(spark, "report_text")
    report = flagship.routes_report_of(_trips(spark, base), JOB_STARTED_AT, REPORT_AT)
    report_io.write_report_text(report, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def export_clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """Write clean in-grid trips as headerless CSV and read them back."""
    path = work_path(spark, "clean_trips_csv")
    trip_io.export_trips(cleaning.clean_grid_trips(_trips(spark, base)), path)
    return trip_io.read_exported_trips(spark, path)


def export_top_routes(spark: SparkSession, base: str) -> DataFrame:
    """Write the replay ranking as exactly one CSV file and read it back."""
    path = work_path(spark, "top_routes_csv")
    report_io.export_ranking(flagship.top_routes(_trips(spark, base)), path)
    return report_io.read_ranking(spark, path)


def ingest_trip_files(spark: SparkSession, base: str) -> DataFrame:
    """Parse the feed lines into the typed trip table, write it, return it."""
    path = work_path(spark, "trip_table")
    trip_io.write_trip_table(trip_io.parse_trip_lines(tables.trip_lines(spark, base)), path)
    return spark.read.parquet(path)


def malformed_trip_lines(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine malformed feed lines with their raw text; return the flags."""
    path = work_path(spark, "malformed_lines")
    validation.malformed_trip_lines(tables.trip_lines(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_id", "source_file", "field_count", "bad_fields")


def read_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """Split stored report lines; quarantine those without exactly 23 fields."""
    rows, quarantine = report_io.parse_report_lines(
        tables.report_lines(spark, base).select("line_id", "line")
    )
    quarantine.write.mode("overwrite").parquet(work_path(spark, "report_line_quarantine"))
    return rows


def late_trips(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines arriving more than a minute behind drop-offs of earlier files."""
    parsed = trip_io.parse_trip_lines(tables.trip_lines(spark, base))
    return lateness.late_trips(parsed)


def all_time_route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact route counts over all clean in-grid trips (the basis of the all-time rankings)."""
    return count_routes(cleaning.clean_grid_trips(_trips(spark, base)))


def driver_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Every driver's shifts, with their trips, taxis and takings."""
    return taxis.driver_shifts(clean_grid_trips(spark, base))


def hourly_cell_flow(spark: SparkSession, base: str) -> DataFrame:
    """Taxis taken and freed per hour and grid cell, and where they gather."""
    return taxis.hourly_cell_flow(clean_grid_trips(spark, base))


def next_fare_wait_by_cell(spark: SparkSession, base: str) -> DataFrame:
    """How long taxis wait for their next passenger, by the cell of the last drop-off."""
    return taxis.next_fare_wait_by_cell(clean_grid_trips(spark, base))


def suspect_fares(spark: SparkSession, base: str) -> DataFrame:
    """Fares far from what other trips between the same cells cost."""
    return taxis.suspect_fares(clean_grid_trips(spark, base))


def taxi_stand_sites(spark: SparkSession, base: str) -> DataFrame:
    """Twenty taxi stands close to where passengers are picked up."""
    return stands.taxi_stand_sites(clean_grid_trips(spark, base))


def fare_quote_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Learn fares from all but the last six hours, save the model, and quote the trips of these hours."""
    return fares.quote_latest_fares(clean_grid_trips(spark, base), work_path(spark, "fare_model"))


def load_trip_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed into a new trip store and return the store."""
    store = work_path(spark, "trip_store")
    trip_store.load_trip_store(tables.trip_lines(spark, base), store)
    return trip_store.read_trip_store(spark, store)


def keep_route_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed into a new trip store and bring the totals per exact route up to date with it."""
    store, totals = work_path(spark, "trip_store"), work_path(spark, "route_totals")
    trip_store.load_trip_store(tables.trip_lines(spark, base), store)
    route_totals.update_route_totals(spark, store, totals)
    return route_totals.read_route_totals(spark, totals)


def repair_report_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the archive of text reports anew with mended lines; set aside what stays unreadable."""
    root = work_path(spark, "report_archive")
    readable, unreadable = report_io.repair_report_lines(tables.report_lines(spark, base))
    readable.select("line").write.text(f"{root}/archive")
    unreadable.write.parquet(f"{root}/unreadable")
    return readable.select("line_id", "written_at", "line", "repaired")


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def sliding_route_counts(spark: SparkSession, base: str) -> DataFrame:
    """The trip table read as a stream; closed windows' exact-route counts."""
    sink, checkpoint = _stream_paths(spark, "sliding_route_counts")
    trips = stream_sources.trip_table_stream(spark, stream_sources.table_path(base, "taxi_trips"))
    return stream_jobs.run_sliding_route_counts(spark, trips, sink, checkpoint)


def sliding_cell_route_counts(spark: SparkSession, base: str) -> DataFrame:
    """The trip table read as a stream; closed windows' grid-cell route counts."""
    sink, checkpoint = _stream_paths(spark, "sliding_cell_route_counts")
    trips = stream_sources.trip_table_stream(spark, stream_sources.table_path(base, "taxi_trips"))
    return stream_jobs.run_sliding_route_counts(spark, trips, sink, checkpoint, key="cell")


def sliding_top_routes(spark: SparkSession, base: str) -> DataFrame:
    """The trip table read as a stream; each closed window's top exact routes."""
    sink, checkpoint = _stream_paths(spark, "sliding_top_routes")
    trips = stream_sources.trip_table_stream(spark, stream_sources.table_path(base, "taxi_trips"))
    return stream_jobs.run_sliding_top_routes(spark, trips, sink, checkpoint, key="coords")


def sliding_top_cell_routes(spark: SparkSession, base: str) -> DataFrame:
    """The trip table read as a stream; each closed window's top grid-cell routes."""
    sink, checkpoint = _stream_paths(spark, "sliding_top_cell_routes")
    trips = stream_sources.trip_table_stream(spark, stream_sources.table_path(base, "taxi_trips"))
    return stream_jobs.run_sliding_top_routes(spark, trips, sink, checkpoint, key="cell")


def stream_clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """The feed-line table read as a stream, passed on as clean in-grid trips."""
    sink, checkpoint = _stream_paths(spark, "stream_clean_trips")
    parsed = stream_sources.trip_line_stream(spark, stream_sources.table_path(base, "trip_lines"))
    return stream_jobs.run_clean_trip_stream(spark, parsed, sink, checkpoint)


def live_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines as a stream; after each trigger the wall-clock report is rewritten."""
    root = work_path(spark, "live_report_stream")
    parsed = stream_sources.trip_line_stream(spark, stream_sources.table_path(base, "trip_lines"))
    return stream_jobs.run_live_report_stream(
        spark, parsed, f"{root}/trips", f"{root}/report", f"{root}/checkpoint"
    )
