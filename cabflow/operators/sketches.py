"""Approximate route statistics for histories too large for exact counting.

* Heavy routes: Spark's ``approx_top_k`` aggregate keeps a frequent-items
  sketch per task (bounded by ``max_items_tracked`` counters) and merges the
  sketches in two levels; its count error is a small fraction of the number of trips,
  about 3.5 / (sketch map size).  With the default 10,000 tracked items that
  is well under 0.1% of N, and a route ahead of the true tenth by more than
  twice the error always ranks in the top ten.  No exact per-route table is
  ever built, so the only shuffle is one sketch per task.
* Distinct routes per window: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation, one register array per window group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, SLIDE_MINUTES, TOP_K, WINDOW_MINUTES, Grid
from cabflow.functions.labels import dropoff_label, pickup_label
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.grid import end_cell, start_cell
from cabflow.operators.routes import check_key
from cabflow.operators.windows import sliding_windows
from cabflow.schema import COORD_KEY

MAX_ITEMS_TRACKED = 10_000
DISTINCT_RSD = 0.01
FILL_BUCKETS = 256
SKETCH_GROUPS = 64
_SEP = "|"


def _route_item(key: str, grid: Grid) -> tuple[Column, Column]:
    if check_key(key) == "coords":
        return pickup_label(), dropoff_label()
    return start_cell(grid), end_cell(grid)


def _fill_routes(items: DataFrame, listed: list[str], need: int) -> list[tuple[str, int]]:
    """Up to ``need`` other existing routes with their exact counts.

    The sketch omits only routes it cannot vouch for, all of them light, so any of
    them may fill an empty slot.  Each pass over all trips takes the smallest route
    of every hash bucket; a last one counts those found.  A bucket can hide
    routes behind another, so passes go on until there are enough or no more.
    """
    found: list[str] = []
    while len(found) < need:
        known = [*listed, *found]
        others = items.where(~F.col("_route").isin(known)) if known else items
        bucket = F.pmod(F.xxhash64("_route"), F.lit(FILL_BUCKETS))
        more = [r["_route"] for r in others.groupBy(bucket).agg(F.min("_route").alias("_route")).collect()]
        if not more:
            break
        found += more
    counts = items.where(F.col("_route").isin(found)).groupBy("_route").count()
    return [(r["_route"], r["count"]) for r in counts.orderBy(F.desc("count"), "_route").limit(need).collect()]


def approx_top_routes(
    trips: DataFrame,
    key: str = "coords",
    k: int = TOP_K,
    grid: Grid = DEFAULT_GRID,
    max_items_tracked: int = MAX_ITEMS_TRACKED,
) -> DataFrame:
    """Approximate top-k routes of all given trips: (rank, startcell, endcell, est_count).

    One pass builds the frequent-items sketches and merges them in groups, then the groups; the at most k
    reported routes come back to the driver.  When the sketch is saturated it
    reports only routes it can vouch for; the remaining slots are filled with
    other existing routes (see ``_fill_routes``), so the output always has
    min(k, number of routes) rows.  Ties among estimates are ordered by label.
    """
    start, end = _route_item(key, grid)
    items = trips.select(F.concat(start, F.lit(_SEP), end).alias("_route"))
    size = int(max_items_tracked)
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))
    partial = items.groupBy(group.alias("_group")).agg(F.expr(f"approx_top_k_accumulate(_route, {size})").alias("_sketch"))
    sketch = partial.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {size}), {int(k)})").alias("_top"))
    hits = [(h["item"], int(h["count"])) for h in (sketch.first()["_top"] or [])]
    if len(hits) < k:
        hits += _fill_routes(items, [h[0] for h in hits], k - len(hits))
    spark = trips.sparkSession
    found = spark.createDataFrame(hits, "_route string, est_count bigint")
    parts = F.split(F.col("_route"), "\\" + _SEP, 2)
    ranked = found.select(
        F.get(parts, 0).alias("startcell"),
        F.get(parts, 1).alias("endcell"),
        "est_count",
    )
    order = Window.orderBy(F.col("est_count").desc(), "startcell", "endcell")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "startcell", "endcell", "est_count"
    )


def approx_top_routes_all_time(
    trips: DataFrame, key: str = "coords", k: int = TOP_K, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Approximate top-k routes over every clean in-grid trip."""
    return approx_top_routes(clean_grid_trips(trips, grid), key, k, grid)


def approx_distinct_routes_per_window(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    minutes: int = WINDOW_MINUTES,
    slide: int = SLIDE_MINUTES,
    rsd: float = DISTINCT_RSD,
) -> DataFrame:
    """Per sliding window: exact trip count and estimated distinct exact routes."""
    framed = sliding_windows(clean_grid_trips(trips, grid), minutes, slide)
    route = F.xxhash64(*[F.col(c) for c in COORD_KEY])
    per_window = framed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, rsd).alias("_approx"),
    )
    return per_window.select(
        "window_start",
        "window_end",
        "trips",
        F.least(F.col("_approx"), F.col("trips")).alias("approx_routes"),
    )
