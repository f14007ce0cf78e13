"""The cell grid: bounding-box test and cell assignment.

``grid_predicate`` keeps points inside the outer box, edges included.
``assign_cells`` computes each end's cell arithmetically: the east index is
``min(floor((lon - west) / lon_step) + 1, size)`` and the south index
``min(floor((north - lat) / lat_step) + 1, size)``; the clamp puts points on
the south and east edges into the last row and column.

``cells_from_grid_map`` instead looks each point up in a grid-map table of
cell boxes.  It does not range-join against 90,000 boxes: the row and column
of the candidate box are computed arithmetically, then an equi-join on
(cell_east, cell_south) fetches the box, and the point is checked against the
box's own edges, falling back to the neighbouring row or column when float
rounding put it across an edge.  The map is broadcast only when its size is
within Spark's broadcast threshold (``spark.sql.autoBroadcastJoinThreshold``);
otherwise Spark sort-merges it on the box indices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.functions.labels import cell_label
from cabflow.schema import TRIP_COLUMNS


def point_in_grid(lat: Column, lon: Column, grid: Grid = DEFAULT_GRID) -> Column:
    return lat.between(F.lit(grid.south), F.lit(grid.north)) & lon.between(
        F.lit(grid.west), F.lit(grid.east)
    )


def grid_predicate(grid: Grid = DEFAULT_GRID) -> Column:
    """Both pickup and drop-off inside the grid; NaN and null fail."""
    return point_in_grid(F.col("pickup_latitude"), F.col("pickup_longitude"), grid) & point_in_grid(
        F.col("dropoff_latitude"), F.col("dropoff_longitude"), grid
    )


def within_grid(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return trips.where(grid_predicate(grid))


def east_index(lon: Column, grid: Grid = DEFAULT_GRID) -> Column:
    raw = F.floor((lon - F.lit(grid.west)) / F.lit(grid.lon_step)) + 1
    return F.least(raw, F.lit(grid.size).cast("bigint"))


def south_index(lat: Column, grid: Grid = DEFAULT_GRID) -> Column:
    raw = F.floor((F.lit(grid.north) - lat) / F.lit(grid.lat_step)) + 1
    return F.least(raw, F.lit(grid.size).cast("bigint"))


def start_cell(grid: Grid = DEFAULT_GRID) -> Column:
    return cell_label(
        east_index(F.col("pickup_longitude"), grid), south_index(F.col("pickup_latitude"), grid)
    )


def end_cell(grid: Grid = DEFAULT_GRID) -> Column:
    return cell_label(
        east_index(F.col("dropoff_longitude"), grid), south_index(F.col("dropoff_latitude"), grid)
    )


def assign_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``startcell`` and ``endcell`` (``east.south`` labels) to in-grid trips."""
    return trips.withColumn("startcell", start_cell(grid)).withColumn("endcell", end_cell(grid))


def _candidate_box(lat: Column, lon: Column, grid: Grid) -> tuple[Column, Column]:
    east = F.greatest(F.lit(1).cast("bigint"), east_index(lon, grid)).cast("int")
    south = F.greatest(F.lit(1).cast("bigint"), south_index(lat, grid)).cast("int")
    return east, south


def _box_holds(lat: Column, lon: Column, grid: Grid) -> Column:
    """Half-open box test with the grid's outer east and south edges closed."""
    c = F.col
    lon_ok = (lon >= c("_west")) & (
        (lon < c("_east")) | ((c("_cell_east") == grid.size) & (lon <= c("_east")))
    )
    lat_ok = (lat <= c("_north")) & (
        (lat > c("_south")) | ((c("_cell_south") == grid.size) & (lat >= c("_south")))
    )
    return lon_ok & lat_ok


_OFFSETS = [(de, ds) for de in (0, -1, 1) for ds in (0, -1, 1)]
# A point within this fraction of a cell from an edge also probes the neighbour.
_EDGE_FRACTION = 1e-6


def _lookup_cell(
    trips: DataFrame, cells: DataFrame, lat_col: str, lon_col: str, out: str, grid: Grid
) -> DataFrame:
    """Attach the grid-map cell holding one end of each trip.

    The arithmetic candidate box is probed with an equi-join on the box
    indices; a point lying within a millionth of a cell of an edge also probes
    the neighbour across that edge, since float rounding can only move it
    that far.  The half-open boxes are disjoint, so exactly one probe survives
    the box test and every input row stays one row, at about one probe per
    point.
    """
    lat, lon = F.col(lat_col), F.col(lon_col)
    east, south = _candidate_box(lat, lon, grid)
    east_pos = (lon - F.lit(grid.west)) / F.lit(grid.lon_step)
    south_pos = (F.lit(grid.north) - lat) / F.lit(grid.lat_step)
    east_frac = east_pos - F.floor(east_pos)
    south_frac = south_pos - F.floor(south_pos)

    def wanted(step: Column, frac: Column) -> Column:
        return (
            (step == 0)
            | ((step == -1) & (frac < _EDGE_FRACTION))
            | ((step == 1) & (frac > 1 - _EDGE_FRACTION))
        )

    offsets = F.array(
        *[
            F.when(
                wanted(F.lit(de), east_frac) & wanted(F.lit(ds), south_frac),
                F.struct(F.lit(de).alias("de"), F.lit(ds).alias("ds")),
            )
            for de, ds in _OFFSETS
        ]
    )
    columns = trips.columns
    # Few points lie so near to an edge; all others have one probe and never meet the nine candidates.
    near_edge = F.least(east_frac, south_frac, 1 - east_frac, 1 - south_frac) < _EDGE_FRACTION
    centre = F.array(F.struct(F.lit(0).alias("de"), F.lit(0).alias("ds")))
    probes = trips.withColumn("_o", F.explode(F.when(near_edge, F.array_compact(offsets)).otherwise(centre))).select(
        *columns,
        (east + F.col("_o.de")).alias("_probe_east"),
        (south + F.col("_o.ds")).alias("_probe_south"),
    )
    boxes = cells.select(
        F.col("cell_id").alias(out),
        F.col("cell_east").alias("_cell_east"),
        F.col("cell_south").alias("_cell_south"),
        F.col("west").alias("_west"),
        F.col("east").alias("_east"),
        F.col("north").alias("_north"),
        F.col("south").alias("_south"),
    )
    hits = probes.join(
        boxes,
        (F.col("_probe_east") == F.col("_cell_east")) & (F.col("_probe_south") == F.col("_cell_south")),
    ).where(_box_holds(lat, lon, grid))
    return hits.select(*columns, out)


def cells_from_grid_map(trips: DataFrame, cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Label both ends of each in-grid trip with the grid-map cell whose box holds it.

    A box holds a point when ``west <= lon < east`` and ``south < lat <= north``;
    the grid's east and south edges belong to the last column and row.
    """
    with_start = _lookup_cell(trips, cells, "pickup_latitude", "pickup_longitude", "startcell", grid)
    with_both = _lookup_cell(with_start, cells, "dropoff_latitude", "dropoff_longitude", "endcell", grid)
    return with_both.select(*TRIP_COLUMNS, "startcell", "endcell")
