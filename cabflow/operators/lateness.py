"""Late arrivals in a trip feed.

Files arrive in name order.  A trip in file f is late when its drop-off is
more than the allowed lateness behind M(f), the greatest drop-off among the
clean in-grid trips of all earlier files.

M(f) is an exclusive running maximum over files, computed without gathering
all files into one task: per-file maxima are range-partitioned by file name;
each partition's overall maximum is a tiny table (one row per partition),
whose exclusive prefix maximum is broadcast back; within a partition a
window function adds the running maximum of earlier files.  Only per-file
rows move; trip rows are joined to their file's M(f) by file name.

The per-file table (one row per file) is written once as a Parquet table in
the shared checkpoint folder, which cuts its lineage: the feed is parsed
twice in all, once for the per-file maxima and once to judge each trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, LATENESS_SECONDS, Grid
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.session import work_path

# Files per range partition of the per-file table in the distributed running maximum.
FILES_PER_PARTITION = 20_000


def earlier_files_max(per_file: DataFrame, partitions: int) -> DataFrame:
    """For each ``source_file``, the greatest ``file_max`` over files sorting before it."""
    ranged = per_file.repartitionByRange(partitions, "source_file").withColumn(
        "_part", F.spark_partition_id()
    )
    part_max = ranged.groupBy("_part").agg(F.max("file_max").alias("_part_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = F.broadcast(part_max.select("_part", F.max("_part_max").over(before).alias("_prefix_max")))
    within = Window.partitionBy("_part").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("_within_max", F.max("file_max").over(within))
    joined = running.join(prefix, "_part", "left")
    return joined.select(
        "source_file",
        F.greatest(F.col("_prefix_max"), F.col("_within_max")).alias("earlier_max"),
    )


def late_trips(
    parsed_lines: DataFrame,
    grid: Grid = DEFAULT_GRID,
    lateness_seconds: int = LATENESS_SECONDS,
    files_per_partition: int = FILES_PER_PARTITION,
) -> DataFrame:
    """Late lines: (line_id, source_file, dropoff_datetime, lateness_sec).

    ``parsed_lines`` are feed lines parsed into trips with ``line_id`` and
    ``source_file``.  Only clean in-grid trips take part; trips of the first
    file are never late; repeated lines are judged separately.
    """
    trips = clean_grid_trips(parsed_lines, grid).select("line_id", "source_file", "dropoff_datetime")
    spark = parsed_lines.sparkSession
    files_path = work_path(spark, "late_trips_files")
    trips.groupBy("source_file").agg(F.max("dropoff_datetime").alias("file_max")).write.parquet(files_path)
    per_file = spark.read.parquet(files_path)
    partitions = max(1, -(-per_file.count() // files_per_partition))
    earlier = earlier_files_max(per_file, partitions).where(F.col("earlier_max").isNotNull())
    judged = trips.join(earlier, "source_file")
    late = judged.where(
        F.col("dropoff_datetime") < F.col("earlier_max") - F.make_dt_interval(secs=F.lit(lateness_seconds))
    )
    return late.select(
        "line_id",
        "source_file",
        "dropoff_datetime",
        (F.unix_seconds(F.col("earlier_max")) - F.unix_seconds(F.col("dropoff_datetime"))).alias(
            "lateness_sec"
        ),
    )
