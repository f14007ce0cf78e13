"""Sliding-window route counts and rankings on a stream.

Trips are cleaned and grid-filtered *before* the watermark, so rejected rows
never advance event time.  The watermark is the greatest drop-off seen minus
the allowed lateness.  Windows are Spark sliding windows one millisecond
longer than the report window (Spark excludes a window's end), so the
watermark delay is one millisecond shorter than the lateness; together a
window ``[s, s + length]`` is emitted exactly when the watermark reaches
``s + length`` and a trip is dropped from it exactly when the window's end is
already at or behind the watermark of the batch before its file.  Exact for
times with whole milliseconds, which is the watermark's own resolution.

Each query has a single stateful operator, and runs with Spark's
single-operator watermark rule (``statefulOperator.allowMultiple`` off), so
late rows are judged against the same watermark that closes windows.  Spark's
default for chained operators judges late rows one trigger behind; with a
backlog processed file after file, a window closed by one file would then
still take trips from the next.

Counts per (window, route) are kept in the state store and emitted once, in
append mode, when their window closes.  Ranking happens per micro-batch on
the emitted rows (all routes of a window are emitted together), with the
same bounded per-group top-k as the batch backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, LATENESS_SECONDS, SLIDE_MINUTES, TOP_K, WINDOW_MINUTES, Grid
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.routes import check_key, counts_for_key, rank_routes_per_group
from cabflow.operators.windows import sliding_windows
from cabflow.schema import COORD_KEY
from cabflow.streaming.arrivals import SEEN_BEFORE


# Late rows are judged by the watermark that also closes windows.
SINGLE_OPERATOR_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def watermark_delay(lateness_seconds: int = LATENESS_SECONDS) -> str:
    return f"{lateness_seconds * 1000 - 1} milliseconds"


def watermarked_clean_trips(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Clean, grid-filter, then track event time on the drop-off."""
    return clean_grid_trips(trips, grid).withWatermark("dropoff_datetime", watermark_delay(lateness_seconds))


def sliding_route_counts(
    trips: DataFrame,
    key: str = "coords",
    grid: Grid = DEFAULT_GRID,
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Per closed window and route, its trip count (stream in, append-mode stream out).

    Trips with ``seen_before`` (see ``arrivals``) skip windows that had closed before their file arrived.
    """
    check_key(key)
    framed = sliding_windows(
        watermarked_clean_trips(trips, grid, lateness_seconds), minutes, slide, keep_struct=True
    )
    if SEEN_BEFORE in framed.columns:
        closed = F.col("window_end") <= F.col(SEEN_BEFORE) - F.make_dt_interval(secs=F.lit(lateness_seconds))
        framed = framed.where(~F.coalesce(closed, F.lit(False)))
    counts = counts_for_key(framed, key, grid, by=["window"])
    route_cols = COORD_KEY + ["startcell", "endcell"] if key == "coords" else ["startcell", "endcell"]
    return counts.select(
        F.col("window.start").alias("window_start"),
        (F.col("window.start") + F.make_dt_interval(mins=F.lit(minutes))).alias("window_end"),
        *route_cols,
        "count",
    )


def rank_emitted_windows(counts: DataFrame, key: str = "coords", k: int = TOP_K) -> DataFrame:
    """Top-k routes of each window in a batch of emitted window counts."""
    ranked = rank_routes_per_group(counts, ["window_start"], k, key)
    return ranked.select("window_start", "window_end", "rank", "startcell", "endcell", "count")
