"""Trip cleaning rules.

Nine tests drop faulty trip records: equal pickup and drop-off times, a
distance or total not above zero, no movement along either axis, and a zero
in any coordinate.  SQL comparison semantics apply throughout: a null makes
the test unknown and drops the row; NaN compares greater than every number
and equal to itself, so a NaN distance passes.  Negative durations pass.

Rules are plain Column predicates over literals and columns, so Catalyst
merges them into one filter and pushes the literal comparisons to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.operators.grid import grid_predicate
from cabflow.schema import COORD_KEY, TRIP_COLUMNS


def nonzero_duration_rule() -> Column:
    return F.col("pickup_datetime") != F.col("dropoff_datetime")


def positive_distance_rule() -> Column:
    return F.col("trip_distance") > 0


def positive_total_rule() -> Column:
    return F.col("total_amount") > 0


def moved_longitude_rule() -> Column:
    return F.col("pickup_longitude") != F.col("dropoff_longitude")


def moved_latitude_rule() -> Column:
    return F.col("pickup_latitude") != F.col("dropoff_latitude")


def nonzero_coordinates_rule() -> Column:
    return (
        (F.col("pickup_longitude") != 0)
        & (F.col("pickup_latitude") != 0)
        & (F.col("dropoff_longitude") != 0)
        & (F.col("dropoff_latitude") != 0)
    )


def clean_predicate() -> Column:
    """All nine cleaning tests as one conjunction."""
    return (
        nonzero_duration_rule()
        & positive_distance_rule()
        & positive_total_rule()
        & moved_longitude_rule()
        & moved_latitude_rule()
        & nonzero_coordinates_rule()
    )


# The nine cleaning tests as Spark SQL, for callers working with views.
CLEAN_CONDITION_SQL = """
    pickup_datetime <> dropoff_datetime
    AND trip_distance > 0 AND total_amount > 0
    AND pickup_longitude <> dropoff_longitude
    AND pickup_latitude <> dropoff_latitude
    AND pickup_longitude <> 0 AND pickup_latitude <> 0
    AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
"""


def register_trips(trips: DataFrame, name: str = "trips") -> str:
    """Expose trips to SQL as a temporary view; returns the view name."""
    trips.createOrReplaceTempView(name)
    return name


def clean_trips_sql(spark: SparkSession, view: str = "trips") -> DataFrame:
    """The cleaning tests written in SQL over a registered trips view.

    Plans to the same filter as :func:`clean_trips`.
    """
    return spark.sql(f"SELECT * FROM {view} WHERE {CLEAN_CONDITION_SQL}")


def nonzero_duration(trips: DataFrame) -> DataFrame:
    return trips.where(nonzero_duration_rule())


def positive_measures(trips: DataFrame) -> DataFrame:
    return trips.where(positive_distance_rule() & positive_total_rule())


def moved_on_both_axes(trips: DataFrame) -> DataFrame:
    return trips.where(moved_longitude_rule() & moved_latitude_rule())


def nonzero_coordinates(trips: DataFrame) -> DataFrame:
    return trips.where(nonzero_coordinates_rule())


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips passing all nine cleaning tests; columns unchanged, duplicates kept."""
    return trips.where(clean_predicate())


def clean_grid_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Clean trips whose pickup and drop-off both lie inside the grid."""
    return trips.where(clean_predicate() & grid_predicate(grid))


# Rules judged one by one, in the order rule_failure_counts reports them.
def named_rules(grid: Grid = DEFAULT_GRID) -> list[tuple[str, Column]]:
    return [
        ("nonzero_duration", nonzero_duration_rule()),
        ("positive_distance", positive_distance_rule()),
        ("positive_total", positive_total_rule()),
        ("moved_longitude", moved_longitude_rule()),
        ("moved_latitude", moved_latitude_rule()),
        ("nonzero_coordinates", nonzero_coordinates_rule()),
        ("within_grid", grid_predicate(grid)),
    ]


def fails(rule: Column) -> Column:
    """True when a rule is false or unknown (null)."""
    return ~F.coalesce(rule, F.lit(False))


def rule_failure_counts(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per rule with the number of input rows failing it on its own.

    A single pass: one global aggregate of seven conditional counts (partial
    per task, merged once), then the wide row is unpivoted into seven rows.
    """
    rules = named_rules(grid)
    wide = trips.agg(
        *[F.count_if(fails(rule)).alias(name) for name, rule in rules]
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, failed_rows)")


# Rejection reasons, in the order they are tested.
def rejection_reason(grid: Grid = DEFAULT_GRID) -> Column:
    missing = F.lit(False)
    for name in ["pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount", *COORD_KEY]:
        missing = missing | F.col(name).isNull()
    return (
        F.when(missing, "missing_value")
        .when(fails(nonzero_duration_rule()), "same_time")
        .when(fails(positive_distance_rule()), "bad_distance")
        .when(fails(positive_total_rule()), "bad_total")
        .when(fails(moved_longitude_rule()), "same_longitude")
        .when(fails(moved_latitude_rule()), "same_latitude")
        .when(fails(nonzero_coordinates_rule()), "zero_coordinate")
        .when(fails(grid_predicate(grid)), "outside_grid")
    )


def rejected_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every row clean_grid_trips drops, with the first rule it fails as ``reason``.

    Together with clean_grid_trips this partitions the input as a multiset.
    """
    reason = rejection_reason(grid)
    return trips.select(*TRIP_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
