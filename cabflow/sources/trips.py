"""Trip readers and writers.

Raw feeds are headerless, comma-separated text without quoting.  They are
read with the fixed 17-column layout (names never inferred, every field as
text) and converted strictly by :mod:`cabflow.functions.parsing`.  The same
conversion serves feed files on disk and feed lines already held in a table,
so both give identical trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.clock import REPORT_TIME_FORMAT
from cabflow.functions.parsing import (
    once,
    split_fields,
    trip_fields_from_array,
    trip_fields_from_text_columns,
)
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA, TRIP_TEXT_SCHEMA

# Raw feed layout: comma-separated, no header, no quoting, text kept as is.
FEED_CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "quote": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Layout of trip files this library writes: Spark's CSV quoting and escaping,
# padding kept, whole-second times.
EXPORT_CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": REPORT_TIME_FORMAT,
}


def read_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    """Headerless trip CSV with the fixed 17-column schema, parsed strictly.

    Empty lines give no row; missing trailing fields are null; fields after
    the 17th are ignored; an invalid field is null.
    """
    text = spark.read.schema(TRIP_TEXT_SCHEMA).options(**FEED_CSV_OPTIONS).csv(path)
    return text.select(once(*trip_fields_from_text_columns()))


def read_trips_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a trip CSV letting Spark guess column types, then name columns by position.

    Inference costs an extra pass over the sampled fraction of the input and
    is fragile: one bad value turns a column into text.  Lines with extra
    fields widen the inferred layout; only the first 17 positions are kept,
    and missing positions become null text columns.
    """
    raw = (
        spark.read.options(**FEED_CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    present = raw.columns[: len(TRIP_COLUMNS)]
    cols = [F.col(c).alias(name) for c, name in zip(present, TRIP_COLUMNS)]
    cols += [F.lit(None).cast("string").alias(name) for name in TRIP_COLUMNS[len(present):]]
    return raw.select(*cols)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trips from a table of feed lines, carrying ``line_id`` and ``source_file``.

    One row per non-empty line.  Header lines and repeated lines become rows
    like any other; there is no de-duplication.  Each line is split once and
    each field converted once (see :func:`cabflow.functions.parsing.once`).
    """
    split = lines.where(F.col("line") != "").select(
        "line_id", "source_file", once(split_fields(F.col("line")).alias("_f"))
    )
    return split.select("line_id", "source_file", once(*trip_fields_from_array(F.col("_f"))))


def write_trip_table(trips: DataFrame, path: str) -> None:
    """Write typed trips as a Parquet table, replacing earlier output."""
    trips.write.mode("overwrite").parquet(path)


def export_trips(trips: DataFrame, path: str, single_file: bool = False) -> None:
    """Write trips as headerless CSV, replacing earlier output.

    One file per task by default; ``single_file`` gathers the rows into one
    task and should be used for small outputs only.
    """
    out = trips.select(*TRIP_COLUMNS)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**EXPORT_CSV_OPTIONS).csv(path)


def read_exported_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read back trips written by :func:`export_trips` with the 17-column schema."""
    return spark.read.schema(TRIP_SCHEMA).options(**EXPORT_CSV_OPTIONS).csv(path)
