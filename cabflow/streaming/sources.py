"""Streaming sources of trips.

Every source reads files with a fixed schema (streams never infer) and
parses trips with the same strict rules as the batch readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.parsing import once, trip_fields_from_text_columns
from cabflow.schema import TRIP_LINE_SCHEMA, TRIP_SCHEMA, TRIP_TEXT_SCHEMA
from cabflow.sources.trips import FEED_CSV_OPTIONS, parse_trip_lines


def _reader(spark: SparkSession, glob: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def table_path(base: str, name: str) -> str:
    """A path that streams the table ``name`` of a folder, be it a single file or a folder of files.

    File streams take folders and patterns but no plain file, so this is a pattern that only the table matches.
    """
    return f"{base}/{name}.parque[t]"


def trip_table_stream(
    spark: SparkSession, directory: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed trips from Parquet files arriving in ``directory`` (optionally filtered by ``glob``)."""
    return _reader(spark, glob, max_files_per_trigger).schema(TRIP_SCHEMA).parquet(directory)


def trip_line_stream(
    spark: SparkSession, directory: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parsed trips, with ``line_id`` and ``source_file``, from Parquet files of feed lines."""
    lines = _reader(spark, glob, max_files_per_trigger).schema(TRIP_LINE_SCHEMA).parquet(directory)
    return parse_trip_lines(lines)


def trip_csv_stream(
    spark: SparkSession,
    directory: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = 1,
    with_file: bool = False,
) -> DataFrame:
    """Parsed trips from headerless feed CSV files, oldest file first.

    Files are taken in modification-time order, ``max_files_per_trigger`` per
    micro-batch (one by default, so each file is its own trigger).  With
    ``with_file``, each trip has its file's ``arrived_at`` and ``file_name``.
    """
    reader = _reader(spark, glob, max_files_per_trigger).schema(TRIP_TEXT_SCHEMA).options(**FEED_CSV_OPTIONS)
    file = [F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("_metadata.file_name").alias("file_name")]
    return reader.csv(directory).select(*(file if with_file else []), once(*trip_fields_from_text_columns()))
