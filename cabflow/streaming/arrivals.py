"""Take many arriving files per trigger, yet judge lateness file by file.

A trip counts in a sliding window only if the window was still open when the trip's
file arrived. With one file per trigger, Spark's watermark decides that, but every
trigger has a fixed cost. Here a first step takes many files at once
and stores each trip with the greatest drop-off of all earlier files; the
sliding count then leaves out the windows that had closed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA

SEEN_BEFORE = "seen_before"
ARRIVED_TRIP_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField(SEEN_BEFORE, T.TimestampType(), True)])
_FILE = ["arrived_at", "file_name"]


def arrival_writer(spark: SparkSession, stage: str, grid: Grid = DEFAULT_GRID):
    """A ``foreachBatch`` function that stores a batch's clean trips below ``stage``.

    Each batch also stores the greatest drop-off so far, which the next one begins
    with. A replayed batch replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        trips = clean_grid_trips(batch, grid)
        latest = trips.groupBy(*_FILE).agg(F.max("dropoff_datetime").alias("latest"))
        before = spark.read.parquet(f"{stage}/latest/batch_id={batch_id - 1}").first()[0] if batch_id else None
        # One row per file of the trigger, so the trigger's limit on files bounds this window.
        earlier = Window.orderBy(*_FILE).rowsBetween(Window.unboundedPreceding, -1)
        known = F.lit(before).cast("timestamp")
        seen = latest.withColumn(SEEN_BEFORE, F.greatest(F.max("latest").over(earlier), known))
        stored = trips.join(seen.drop("latest"), _FILE).select(*TRIP_COLUMNS, SEEN_BEFORE)
        stored.write.mode("overwrite").parquet(f"{stage}/trips/batch_id={batch_id}")
        latest.agg(F.greatest(F.max("latest"), known).alias("latest")).write.mode("overwrite").parquet(f"{stage}/latest/batch_id={batch_id}")

    return write


def arrived_trips(spark: SparkSession, files: DataFrame, stage: str, checkpoint: str) -> DataFrame:
    """Store all files that have arrived, then stream the stored trips.

    ``files`` is a stream of trips with ``arrived_at`` and ``file_name``. All stored
    batches are taken in one trigger of the returned stream: were one split,
    its first half would close windows for the second.
    """
    files.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(arrival_writer(spark, stage)).start().awaitTermination()
    return spark.readStream.schema(ARRIVED_TRIP_SCHEMA).parquet(f"{stage}/trips/batch_id=*")
