"""The flagship pipeline and its variants.

clean -> grid -> window -> count -> rank -> label, as one lazy DataFrame plan
per result.  Replay bounds are resolved first by one small aggregate and then
enter the plan as literals (see :mod:`cabflow.operators.windows`), so the
windowed pass pushes its time filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, SLIDE_MINUTES, TOP_K, WINDOW_MINUTES, Grid
from cabflow.functions.clock import elapsed_seconds, instant
from cabflow.operators.cleaning import clean_grid_trips, clean_predicate
from cabflow.operators.grid import end_cell, grid_predicate, start_cell
from cabflow.operators.report import ranking_slots, routes_report
from cabflow.operators.routes import (
    counts_for_key,
    rank_routes,
    rank_routes_per_group,
    route_counts,
    cell_route_counts,
)
from cabflow.operators.windows import (
    WindowBounds,
    in_window_predicate,
    report_bounds,
    sliding_windows,
    trips_in_window,
)
from cabflow.schema import COORD_KEY

Instant = str | dt.datetime | None


@dataclass(frozen=True)
class Windowed:
    """Clean in-grid trips, the report window, and the trips inside it."""

    clean: DataFrame
    bounds: WindowBounds
    trips: DataFrame


def windowed_trips(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    live_flag: str | None = "N",
    minutes: int = WINDOW_MINUTES,
    as_of: Instant = None,
    tail_search: bool = True,
) -> Windowed:
    keep = clean_predicate() & grid_predicate(grid)
    clean = trips.where(keep)
    bounds = report_bounds(trips, keep, live_flag, minutes, as_of, tail_search)
    return Windowed(clean, bounds, trips_in_window(clean, bounds))


def top_routes(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    live_flag: str | None = "N",
    key: str = "coords",
    k: int = TOP_K,
    minutes: int = WINDOW_MINUTES,
    as_of: Instant = None,
) -> DataFrame:
    """The k most frequent routes of the report window as (rank, startcell, endcell, count).

    Replay mode (default) ends the window at the latest clean in-grid
    drop-off; ``live_flag="Y"`` ends it at ``as_of`` (or the current time).
    ``key="cell"`` ranks grid-cell pairs instead of exact coordinates.
    """
    w = windowed_trips(trips, grid, live_flag, minutes, as_of)
    return rank_routes(counts_for_key(w.trips, key, grid), k, key)


def window_route_counts(trips: DataFrame, grid: Grid = DEFAULT_GRID, key: str = "coords") -> DataFrame:
    """Route counts (exact or by cell) of the replay window."""
    w = windowed_trips(trips, grid)
    if key == "coords":
        return route_counts(w.trips)
    return cell_route_counts(w.trips, grid)


def routes_report_of(
    trips: DataFrame,
    started_at: Instant,
    report_at: Instant,
    grid: Grid = DEFAULT_GRID,
    live_flag: str | None = "N",
    key: str = "coords",
    minutes: int = WINDOW_MINUTES,
    as_of: Instant = None,
) -> DataFrame:
    """The one-row, 23-column report: window bounds, ten route slots, job delay.

    The delay is ``report_at`` minus ``started_at``, each truncated to whole
    seconds; None means the current time.  Replay with no surviving trip
    gives null bounds and labels; live mode always has its bounds.
    """
    w = windowed_trips(trips, grid, live_flag, minutes, as_of)
    ranking = rank_routes(counts_for_key(w.trips, key, grid), TOP_K, key)
    delay = elapsed_seconds(instant(started_at), instant(report_at))
    return routes_report(ranking, w.bounds.start, w.bounds.end, delay)


def slots_of(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return ranking_slots(top_routes(trips, grid))


def cleaning_funnel(trips: DataFrame, grid: Grid = DEFAULT_GRID, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Rows surviving each stage of the report, with the replay bounds, as one row.

    Two passes: one global aggregate gives the raw, clean and in-grid counts
    together with the latest clean drop-off; the windowed pass, filtered on
    literal bounds, counts window rows and distinct exact and cell routes.
    """
    clean = clean_predicate()
    kept = clean & grid_predicate(grid)
    first = trips.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(kept).alias("grid_rows"),
        F.unix_micros(F.max(F.when(kept, F.col("dropoff_datetime")))).alias("_end"),
    ).first()
    end_micros = first["_end"]
    if end_micros is None:
        start = end = F.lit(None).cast("timestamp")
        window = trips.where(F.lit(False))
    else:
        end = F.timestamp_micros(F.lit(end_micros))
        start = F.timestamp_micros(F.lit(end_micros - minutes * 60 * 1_000_000))
        window = trips.where(kept & in_window_predicate(start, end))
    stats = window.agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count_distinct(*[F.col(c) for c in COORD_KEY]).alias("coord_routes"),
        F.count_distinct(start_cell(grid), end_cell(grid)).alias("cell_routes"),
    )
    return stats.select(
        F.lit(first["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(first["clean_rows"]).cast("bigint").alias("clean_rows"),
        F.lit(first["grid_rows"]).cast("bigint").alias("grid_rows"),
        "window_rows",
        "coord_routes",
        "cell_routes",
        start.alias("window_start"),
        end.alias("window_end"),
    )


def top_routes_all_time(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, key: str = "coords", k: int = TOP_K
) -> DataFrame:
    """The k most frequent routes over all clean in-grid trips, with no time window."""
    return rank_routes(counts_for_key(clean_grid_trips(trips, grid), key, grid), k, key)


def top_routes_every_window(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    key: str = "coords",
    k: int = TOP_K,
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
) -> DataFrame:
    """Backfill: the k most frequent routes of every sliding window holding a trip.

    Each trip joins every window holding both its times (at most
    length / slide + 1 of them); counts are keyed by (window, route), and the
    per-window ranking keeps k rows per window and task before its shuffle.
    """
    framed = sliding_windows(clean_grid_trips(trips, grid), minutes, slide)
    counts = counts_for_key(framed, key, grid, by=["window_start", "window_end"])
    ranked = rank_routes_per_group(counts, ["window_start"], k, key)
    return ranked.select("window_start", "window_end", "rank", "startcell", "endcell", "count")
