"""All-time totals per exact route that follow the trip store from load to load.

Each update writes a new table of totals, made of the last one and the trips that came in since. It counts only
once its line is added to ``updates``, together with the feed files that it took in. An update that breaks
off before that leaves no trace in the totals, and the next one takes the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schema import COORD_KEY
from cabflow.sources.trip_store import FILE_SCHEMA, read_table, read_trip_store

UPDATE_SCHEMA = "number int, folder string, source_files array<string>"
# Dollars are added up as decimals, so that the order of loads doesn't change the sum; only amounts too large for that are added as doubles.
TOTALS_SCHEMA = ", ".join(f"{c} double" for c in COORD_KEY) + ", count long, dollars decimal(38,10), large_dollars double, last_dropoff timestamp"
DOLLARS = "try_cast(total_amount as decimal(28,10))"


def _latest(spark: SparkSession, totals: str) -> DataFrame:
    last = read_table(spark, f"{totals}/updates", UPDATE_SCHEMA).agg(F.max(F.struct("number", "folder"))).first()[0]
    return read_table(spark, f"{totals}/{last.folder if last else 'none'}", TOTALS_SCHEMA)


def read_route_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Trips, takings and latest drop-off of every exact route, as of the last update."""
    takings = F.coalesce(F.col("dollars").cast("double"), F.lit(0.0)) + F.coalesce("large_dollars", F.lit(0.0))
    return _latest(spark, totals).select(*COORD_KEY, "count", takings.alias("takings"), "last_dropoff")


def update_route_totals(spark: SparkSession, store: str, totals: str) -> None:
    """Add the trips of all files that were loaded into the trip store since the last update.

    Files are loaded in the order of their names, so Parquet skips the stored trips of earlier ones. One update may run at a time.
    """
    updates = read_table(spark, f"{totals}/updates", UPDATE_SCHEMA)
    counted = updates.select(F.explode("source_files").alias("source_file"))
    files = read_table(spark, f"{store}/files", FILE_SCHEMA).distinct().join(counted, "source_file", "left_anti")
    first, number = files.agg(F.min("source_file")).first()[0], updates.count()
    if first is None:
        return
    added = (
        read_trip_store(spark, store)
        .where(F.col("source_file") >= first)
        .join(files, "source_file", "left_semi")
        .groupBy(*COORD_KEY)
        .agg(
            F.count("*").alias("count"),
            F.expr(f"sum({DOLLARS})").alias("dollars"),
            F.expr(f"sum(if({DOLLARS} is null, total_amount, null))").alias("large_dollars"),
            F.max("dropoff_datetime").alias("last_dropoff"),
        )
    )
    merged = _latest(spark, totals).unionByName(added).groupBy(*COORD_KEY)
    folder = f"totals-{uuid.uuid4().hex}"
    merged.agg(*[F.sum(c).alias(c) for c in ("count", "dollars", "large_dollars")], F.max("last_dropoff").alias("last_dropoff")).write.parquet(f"{totals}/{folder}")
    # One row in one file: the update counts in whole or not at all.
    update = files.agg(F.lit(number).alias("number"), F.lit(folder).alias("folder"), F.collect_list("source_file").alias("source_files"))
    update.coalesce(1).write.mode("append").parquet(f"{totals}/updates")
