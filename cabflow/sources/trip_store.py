"""A lasting store of clean trips that grows with every load of arriving files.

The folder ``trips`` holds each clean in-grid trip once, divided by the date of its drop-off; ``files``
lists the feed files loaded so far. A load takes only files that aren't listed, and compares their
trips only with the stored dates that they touch. Files are listed last: if a load
breaks off, the next one takes them again and skips the trips already stored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.cleaning import clean_grid_trips
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabflow.sources.trips import parse_trip_lines

FILE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])
STORE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), *FILE_SCHEMA.fields, T.StructField("trip_date", T.DateType()), *TRIP_SCHEMA.fields]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that loads add to; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # nothing was loaded yet
            raise
        return spark.createDataFrame([], schema)


def read_trip_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored trips, each with the line and file that it first came in."""
    return read_table(spark, f"{store}/trips", STORE_SCHEMA).select(*STORE_SCHEMA.names)


def load_trip_store(lines: DataFrame, store: str) -> None:
    """Add the trips of all files in ``lines`` (line_id, source_file, line) that weren't loaded before.

    Loads must follow the order of arrival, which is that of the file names. Trips are the same if all
    their values are; the first to arrive is kept.
    """
    spark = lines.sparkSession
    fresh = lines.join(read_table(spark, f"{store}/files", FILE_SCHEMA), "source_file", "left_anti")
    trips = (
        clean_grid_trips(parse_trip_lines(fresh))
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min(F.struct("source_file", "line_id")).alias("first"))
        .select("first.line_id", "first.source_file", F.to_date("dropoff_datetime").alias("trip_date"), *TRIP_COLUMNS)
    )
    dates = [row[0] for row in trips.select("trip_date").distinct().collect()]
    if dates:
        stored = read_trip_store(spark, store).where(F.col("trip_date").isin(dates))
        stored = stored.select(*[F.col(c).alias(f"stored_{c}") for c in TRIP_COLUMNS])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in TRIP_COLUMNS])
        added = trips.join(stored, same, "left_anti").repartition("trip_date", F.pmod("line_id", F.lit(8)))
        added.write.mode("append").partitionBy("trip_date").parquet(f"{store}/trips")
    fresh.select("source_file").distinct().write.mode("append").parquet(f"{store}/files")
