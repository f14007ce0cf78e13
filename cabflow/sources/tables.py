"""A folder of Parquet tables, one file or folder per table name.

The tables are ``taxi_trips`` (typed trips), ``trip_lines`` (raw feed lines
with their file), ``grid_cells`` (the grid map), ``report_requests`` and
``report_lines`` (stored text reports).  Reads are lazy; Spark prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.schema import GRID_MAP_SCHEMA, TRIP_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def taxi_trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_trips").select(*TRIP_COLUMNS)


def trip_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trip_lines").select("line_id", "source_file", "line")


def grid_cells(spark: SparkSession, base: str) -> DataFrame:
    """The grid map, read with its own schema (never inferred)."""
    return spark.read.schema(GRID_MAP_SCHEMA).parquet(table_path(base, "grid_cells"))


def read_grid_map(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """A grid map (cell_id, cell_east, cell_south, west, east, north, south) from Parquet or CSV.

    The map is read with its own fixed schema; CSV maps may carry a header.
    """
    reader = spark.read.schema(GRID_MAP_SCHEMA)
    if fmt == "csv":
        return reader.option("header", str(header).lower()).csv(path)
    return reader.format(fmt).load(path)


def report_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_requests")


def report_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_lines").select("line_id", "written_at", "line")
