"""Find published window rankings that late trips have made wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, LATENESS_SECONDS, TOP_K, Grid
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.plans.flagship import top_routes_every_window

SHOWN = ["startcell", "endcell", "count"]


def corrected_windows(trips: DataFrame, published: DataFrame, k: int = TOP_K, lateness_seconds: int = LATENESS_SECONDS, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The rankings, counted from all trips, of the closed windows whose published ranking differs or is missing.

    ``trips`` is the whole feed, late trips included; ``published`` has window_start, rank, startcell, endcell and count, as the
    sliding stream appends them. A window is closed when it ends at least ``lateness_seconds`` before the latest clean drop-off. Each row shows
    the corrected route of a rank and, as published_startcell, published_endcell and published_count, what was published there.
    """
    latest = clean_grid_trips(trips, grid).agg((F.max("dropoff_datetime") - F.make_dt_interval(secs=F.lit(lateness_seconds))).alias("closed_until"))
    whole = top_routes_every_window(trips, k=k, grid=grid).join(F.broadcast(latest), F.col("window_end") <= F.col("closed_until"))  # one row
    before = published.select("window_start", "rank", *[F.col(name).alias(f"published_{name}") for name in SHOWN])
    both = whole.join(before, ["window_start", "rank"], "full")
    same = F.lit(True)
    for name in SHOWN:
        same &= F.col(name).eqNullSafe(F.col(f"published_{name}"))
    wrong = both.groupBy("window_start").agg(F.bool_and(same).alias("right")).where("not right").select("window_start")
    return both.where("window_end is not null").join(wrong, "window_start", "left_semi").select("window_start", "window_end", "rank", *SHOWN, *[f"published_{name}" for name in SHOWN])


def write_corrected_windows(trips: DataFrame, published: DataFrame, path: str) -> DataFrame:
    """Write the rankings of ``corrected_windows`` as a table of their own, and return it. The published ones stay as they are."""
    corrected_windows(trips, published).write.parquet(path)
    return trips.sparkSession.read.parquet(path)
