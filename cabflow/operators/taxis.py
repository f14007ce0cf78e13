"""What trips tell about drivers, taxis, places and fares.

All functions take clean in-grid trips. Work that follows one driver or one taxi through time is done per day
first and joined across days afterwards, so a driver or taxi with very many trips is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.operators.grid import assign_cells, end_cell, start_cell

SHIFT_BREAK = "INTERVAL 4 HOURS"
LEAST_ROUTE_TRIPS = 3
SUSPECT_FACTOR = 5


def driver_shifts(trips: DataFrame) -> DataFrame:
    """Each driver's trips split into shifts, wherever drop-offs lie more than four hours apart.

    Trips without a licence are left out. ``taxis`` counts the different taxis of a shift, unknown ones not.
    """
    known = trips.where(F.col("hack_license").isNotNull())
    # A session ends where the gap is reached; a microsecond more keeps exactly four hours together.
    session = F.session_window("dropoff_datetime", "4 hours 1 microsecond")
    parts = known.groupBy("hack_license", F.to_date("dropoff_datetime").alias("day"), session).agg(
        F.min("dropoff_datetime").alias("first"),
        F.max("dropoff_datetime").alias("last"),
        F.count("*").alias("trips"),
        F.collect_set("medallion").alias("taxis"),
        F.sum("total_amount").alias("takings"),
    )
    in_time = Window.partitionBy("hack_license").orderBy("first")
    opens = F.lag("last").over(in_time) + F.expr(SHIFT_BREAK) < F.col("first")
    numbered = parts.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn("shift", F.sum("opens").over(in_time))
    return numbered.groupBy("hack_license", "shift").agg(
        F.min("first").alias("first_dropoff"),
        F.max("last").alias("last_dropoff"),
        F.sum("trips").alias("trips"),
        F.size(F.array_distinct(F.flatten(F.collect_list("taxis")))).cast("long").alias("taxis"),
        F.sum("takings").alias("takings"),
    ).drop("shift")


def hourly_cell_flow(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pickups and drop-offs per hour and cell, and the taxis that have gathered there so far.

    ``balance`` is all drop-offs less all pickups of the cell up to the end of the hour.
    """
    events = trips.select(
        F.inline(
            F.array(
                F.struct(F.date_trunc("hour", "pickup_datetime").alias("hour"), start_cell(grid).alias("cell_id"), F.lit(1).alias("up"), F.lit(0).alias("off")),
                F.struct(F.date_trunc("hour", "dropoff_datetime").alias("hour"), end_cell(grid).alias("cell_id"), F.lit(0).alias("up"), F.lit(1).alias("off")),
            )
        )
    )
    hourly = events.groupBy("hour", "cell_id").agg(F.sum("up").alias("pickups"), F.sum("off").alias("dropoffs"))
    so_far = Window.partitionBy("cell_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


def next_fare_wait_by_cell(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """How long taxis wait for their next pickup, by the cell in which they let a passenger out.

    The next pickup is the taxi's earliest at or after the drop-off, wherever it is. Trips without
    a taxi, or with a pickup that isn't before the drop-off, are left out.
    """
    usable = trips.where(F.col("medallion").isNotNull() & (F.col("pickup_datetime") < F.col("dropoff_datetime")))
    pickup = F.struct(F.col("pickup_datetime").alias("at"), F.lit(True).alias("is_pickup"), F.lit(None).cast("string").alias("cell_id"))
    dropoff = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(False).alias("is_pickup"), end_cell(grid).alias("cell_id"))
    events = usable.select("medallion", F.inline(F.array(pickup, dropoff))).withColumn("day", F.to_date("at"))

    pickup_at = F.when(F.col("is_pickup"), F.col("at"))
    later_days = Window.partitionBy("medallion").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = events.groupBy("medallion", "day").agg(F.min(pickup_at).alias("first")).select("medallion", "day", F.min("first").over(later_days).alias("next_day"))
    # From the day's end backwards, pickups before drop-offs of the same instant.
    backwards = Window.partitionBy("medallion", "day").orderBy(F.desc("at"), F.desc("is_pickup")).rowsBetween(Window.unboundedPreceding, 0)
    followed = events.withColumn("next", F.min(pickup_at).over(backwards)).where(~F.col("is_pickup")).join(days, ["medallion", "day"])
    wait = (F.unix_micros(F.coalesce("next", "next_day")) - F.unix_micros("at")) / 1e6
    return followed.select("cell_id", wait.alias("wait")).groupBy("cell_id").agg(
        F.count("*").alias("dropoffs"), F.count("wait").alias("followed"), F.median("wait").alias("median_wait_sec")
    )


def suspect_fares(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips that cost over five times, or under a fifth of, the median fare between the same two cells.

    Routes of fewer than three trips are too few to judge by. Trips without a fare are left out.
    """
    fares = assign_cells(trips.where(F.col("fare_amount").isNotNull()), grid).select(
        "medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "fare_amount", "startcell", "endcell"
    )
    usual = fares.groupBy("startcell", "endcell").agg(F.count("*").alias("route_trips"), F.median("fare_amount").alias("median_fare")).where(F.col("route_trips") >= LEAST_ROUTE_TRIPS)
    fare, median = F.col("fare_amount"), F.col("median_fare")
    far_off = (fare > SUSPECT_FACTOR * median) | (SUSPECT_FACTOR * fare < median)
    return fares.join(usual, ["startcell", "endcell"]).where(far_off).select(*fares.columns, "route_trips", "median_fare")
