"""Report windows.

A report window is a closed interval ``[start, end]``.  In replay mode it ends
at the latest drop-off of the clean in-grid trips; in live mode it ends at a
clock instant.  A trip is in the window when both its pickup and its drop-off
lie inside, so trips longer than the window never count.

Replay bounds are resolved by one global ``max`` aggregate (partial per task,
one merge) and then enter the plan as timestamp literals.  Literal bounds are
pushed into the Parquet scan of the windowed pass, where row-group statistics
skip every group that ends before the window: on a drop-off-ordered history
that pass reads little more than the window itself.

Sliding windows ``[s, s + length]`` start on every ``slide`` boundary from
midnight UTC.  They are built with Spark's ``window`` on the drop-off, with the
length stretched by one millisecond because Spark's windows exclude their end;
the exact closed bounds are then re-applied to both times.  The same
expression serves batch backfills and watermarked streams.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import SLIDE_MINUTES, WINDOW_MINUTES
from cabflow.functions.clock import instant, minutes as minutes_interval


@dataclass(frozen=True)
class WindowBounds:
    """Closed window bounds as Columns; ``empty`` when no trip survived."""

    start: Column
    end: Column
    empty: bool = False

    def frame(self, spark: SparkSession) -> DataFrame:
        """The bounds as a one-row DataFrame (null bounds when empty)."""
        return spark.range(1).select(
            self.start.cast("timestamp").alias("window_start"),
            self.end.cast("timestamp").alias("window_end"),
        )


def _micros_literal(value: int | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(value))


def latest_dropoff_micros(trips: DataFrame) -> int | None:
    """Greatest drop-off as epoch microseconds (None for no rows): one small job."""
    return trips.agg(F.unix_micros(F.max("dropoff_datetime"))).first()[0]


# Tail searched for the latest kept drop-off before all rows are.
TAIL_SEARCH_MINUTES = 120


def latest_kept_dropoff_micros(
    trips: DataFrame,
    keep: Column,
    first_tail_minutes: int = TAIL_SEARCH_MINUTES,
) -> int | None:
    """Greatest drop-off among rows satisfying ``keep``, reading as little as possible.

    One pass reads only the drop-off column for its overall range.  Then the
    kept rows are searched in a tail ``[latest - span, latest]`` whose bound
    is a literal, so Parquet skips every row group ending before it.  A kept
    row found there is the answer (any later kept row would lie in the tail
    too); otherwise, as after one faulty date in the far future, a single
    unbounded pass decides.  On drop-off-ordered history
    this reads one column fully and a few row groups of the others.
    """
    dropoff = F.col("dropoff_datetime")
    span = trips.agg(
        F.unix_micros(F.min(dropoff)).alias("lo"), F.unix_micros(F.max(dropoff)).alias("hi")
    ).first()
    if span["hi"] is None:
        return None
    tail = first_tail_minutes * 60 * 1_000_000
    if span["hi"] - tail > span["lo"]:
        bound = _micros_literal(span["hi"] - tail)
        found = trips.where(keep & (dropoff >= bound)).agg(F.unix_micros(F.max(dropoff))).first()[0]
        if found is not None:
            return found
    return trips.where(keep).agg(F.unix_micros(F.max(dropoff))).first()[0]


def replay_bounds_of(trips: DataFrame, keep: Column, minutes: int = WINDOW_MINUTES) -> WindowBounds:
    """Replay bounds for the rows of ``trips`` satisfying ``keep`` (see latest_kept_dropoff_micros)."""
    return _bounds_ending(latest_kept_dropoff_micros(trips, keep), minutes)


def _bounds_ending(end_micros: int | None, minutes: int) -> WindowBounds:
    if end_micros is None:
        none = F.lit(None).cast("timestamp")
        return WindowBounds(none, none, empty=True)
    end = _micros_literal(end_micros)
    start = _micros_literal(end_micros - minutes * 60 * 1_000_000)
    return WindowBounds(start, end)


def replay_window(trips: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """One row: the window ending at the latest drop-off of ``trips`` (lazy).

    ``trips`` must already be clean and in the grid, so rejected rows never
    move the window.  Both bounds are null when ``trips`` is empty.
    """
    end = F.max("dropoff_datetime")
    return trips.agg((end - minutes_interval(minutes)).alias("window_start"), end.alias("window_end"))


def replay_bounds(trips: DataFrame, minutes: int = WINDOW_MINUTES) -> WindowBounds:
    """Resolve the replay window of already-filtered trips once, as literal bounds."""
    return _bounds_ending(latest_dropoff_micros(trips), minutes)


def live_bounds(minutes: int = WINDOW_MINUTES, as_of: str | dt.datetime | None = None) -> WindowBounds:
    """The window ending at one clock instant, read once.

    With ``as_of`` None the instant is the query's ``current_timestamp()``,
    which Spark evaluates once per query, so both bounds share it.
    """
    end = instant(as_of)
    return WindowBounds(end - minutes_interval(minutes), end)


def report_bounds(
    trips: DataFrame,
    keep: Column,
    live_flag: str | None = "N",
    minutes: int = WINDOW_MINUTES,
    as_of: str | dt.datetime | None = None,
    tail_search: bool = True,
) -> WindowBounds:
    """Live bounds when the flag is exactly ``"Y"``, else replay bounds of the rows passing ``keep``.

    ``tail_search`` suits columnar sources with row-group statistics; for
    row-oriented input (CSV) one plain aggregate over the kept rows is cheaper.
    """
    if live_flag == "Y":
        return live_bounds(minutes, as_of)
    if tail_search:
        return replay_bounds_of(trips, keep, minutes)
    return replay_bounds(trips.where(keep), minutes)


def in_window_predicate(start: Column, end: Column) -> Column:
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return pickup.between(start, end) & dropoff.between(start, end)


def trips_in_window(trips: DataFrame, bounds: WindowBounds) -> DataFrame:
    """Trips whose pickup and drop-off both lie in the closed window."""
    if bounds.empty:
        return trips.where(F.lit(False))
    return trips.where(in_window_predicate(bounds.start, bounds.end))


def window_struct(minutes: int = WINDOW_MINUTES, slide: int = SLIDE_MINUTES) -> Column:
    """Spark's sliding window on the drop-off, one millisecond longer than the report window."""
    return F.window(
        "dropoff_datetime", f"{minutes} minutes 1 millisecond", f"{slide} minutes"
    )


def sliding_windows(
    trips: DataFrame,
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
    keep_struct: bool = False,
) -> DataFrame:
    """One row per (trip, window) for every sliding window holding the whole trip.

    Adds ``window_start`` and ``window_end`` (``window_start`` + length).  With
    ``keep_struct`` the Spark window struct stays as column ``window`` so that a
    watermarked stream can group and evict by it.
    """
    length = minutes_interval(minutes)
    framed = trips.withColumn("window", window_struct(minutes, slide))
    framed = framed.withColumn("window_start", F.col("window.start")).withColumn(
        "window_end", F.col("window.start") + length
    )
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    inside = (
        (pickup >= F.col("window_start"))
        & (pickup <= F.col("window_end"))
        & (dropoff <= F.col("window_end"))
    )
    framed = framed.where(inside)
    return framed if keep_struct else framed.drop("window")
