"""Route counting and ranking.

A route is a directed pair of ends: exact coordinates (``key="coords"``) or
grid cells (``key="cell"``).  Counting is a hash aggregate with map-side
partial counts, so a route holding a third of all trips costs one row per
task before the shuffle.

Ranking is count descending with a total tie order, so results never depend
on partitioning: exact routes break ties on pickup longitude, pickup
latitude, drop-off longitude, drop-off latitude (as numbers); cell routes on
start cell, then end cell (as strings, by code point).

Global top-k is ``orderBy(...).limit(k)`` (each task keeps its own k, one
merge).  Per-group top-k is ``row_number`` followed by ``rank <= k``, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so at most k rows per group and task cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, TOP_K, Grid
from cabflow.functions.labels import dropoff_label, pickup_label
from cabflow.operators.grid import end_cell, start_cell
from cabflow.schema import CELL_KEY, COORD_KEY

KEYS = ("coords", "cell")


def check_key(key: str) -> str:
    if key not in KEYS:
        raise ValueError(f"route key must be one of {KEYS}, not {key!r}")
    return key


def route_order(key: str = "coords") -> list[Column]:
    """The ranking order: count descending, then the route's tie keys ascending."""
    tie = COORD_KEY if check_key(key) == "coords" else CELL_KEY
    return [F.col("count").desc(), *[F.col(c).asc() for c in tie]]


def with_route_labels(frame: DataFrame) -> DataFrame:
    """Add ``startcell``/``endcell`` labels (``"lat lon"``) to an exact-route frame."""
    return frame.withColumn("startcell", pickup_label()).withColumn("endcell", dropoff_label())


def route_counts(trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trips per exact directed route (optionally within groups ``by``), labelled."""
    keys = [*(by or []), *COORD_KEY]
    counts = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return with_route_labels(counts).select(*keys, "startcell", "endcell", "count")


def cell_route_counts(
    trips: DataFrame, grid: Grid = DEFAULT_GRID, by: list[str] | None = None
) -> DataFrame:
    """Trips per directed pair of grid cells (optionally within groups ``by``)."""
    keys = [*(by or [])]
    labelled = trips.select(*keys, start_cell(grid).alias("startcell"), end_cell(grid).alias("endcell"))
    return labelled.groupBy(*keys, *CELL_KEY).agg(F.count(F.lit(1)).alias("count"))


def counts_for_key(
    trips: DataFrame, key: str = "coords", grid: Grid = DEFAULT_GRID, by: list[str] | None = None
) -> DataFrame:
    if check_key(key) == "coords":
        return route_counts(trips, by)
    return cell_route_counts(trips, grid, by)


def rank_routes(counts: DataFrame, k: int = TOP_K, key: str = "coords") -> DataFrame:
    """The k most frequent routes as (rank, startcell, endcell, count)."""
    order = route_order(key)
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "startcell", "endcell", "count"
    )


def rank_routes_per_group(
    counts: DataFrame, group: list[str], k: int | Column = TOP_K, key: str = "coords"
) -> DataFrame:
    """The k most frequent routes of every group, one row per (group, rank)."""
    spec = Window.partitionBy(*group).orderBy(*route_order(key))
    limit = k if isinstance(k, Column) else F.lit(k)
    ranked = counts.withColumn("rank", F.row_number().over(spec).cast("int"))
    return ranked.where(F.col("rank") <= limit)


def top_routes_of(
    trips: DataFrame, key: str = "coords", k: int = TOP_K, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Count the given trips by route and keep the k most frequent."""
    return rank_routes(counts_for_key(trips, key, grid), k, key)
