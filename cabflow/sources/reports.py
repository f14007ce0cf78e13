"""Report, ranking and audit files.

* Text form: one delimited line per report, nulls as ``NULL``.
* Final form: CSV with a header, nulls as ``NULL``, times ``yyyy-MM-dd HH:mm:ss``.
* Audit: one headerless text column, the job start as ``yyyy-MM-dd HH:mm:ss.SSS``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.clock import AUDIT_TIME_FORMAT, REPORT_TIME_FORMAT, instant
from cabflow.functions.parsing import fraction_timestamp, strict_long
from cabflow.operators.report import report_line
from cabflow.schema import RANKING_SCHEMA, REPORT_COLUMNS, REPORT_LABEL_COLUMNS, REPORT_SCHEMA

REPORT_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "timestampFormat": REPORT_TIME_FORMAT,
}

# Report history keeps window bounds to the microsecond: live windows end at
# request instants with fractions of a second.
HISTORY_CSV_OPTIONS = {**REPORT_CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_report_text(report: DataFrame, path: str, sep: str = "|") -> None:
    """Overwrite ``path`` with one delimited text line per report row."""
    report_line(report, sep).write.mode("overwrite").text(path)


def split_report_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Split delimited report lines into the 23 typed columns plus ``_fields``.

    ``_fields`` holds the field count; callers keep rows with exactly 23.
    Fields equal to ``NULL`` or empty are null; times are UTC
    ``yyyy-MM-dd HH:mm:ss`` with an optional fraction; the delay is a whole
    number; labels stay text.
    """
    parts = F.split(F.col("line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    fields = lines.withColumn("_parts", parts)

    def field(i: int):
        text = F.get(F.col("_parts"), i)
        return F.when((text != "NULL") & (text != ""), text)

    typed = [
        fraction_timestamp(field(0)).alias("pickup_datetime"),
        fraction_timestamp(field(1)).alias("dropoff_datetime"),
        *[field(i + 2).alias(name) for i, name in enumerate(REPORT_LABEL_COLUMNS)],
        strict_long(field(len(REPORT_COLUMNS) - 1)).alias("delay_in_sec"),
    ]
    keep = [c for c in lines.columns if c != "line"]
    return fields.select(*keep, *typed, F.size("_parts").alias("_fields"), "line")


def parse_report_lines(lines: DataFrame, sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Well-formed report rows and the quarantined lines of the wrong shape.

    Returns ``(rows, quarantine)``: rows for lines with exactly 23 fields, and
    the other lines (including empty ones) with their raw text and field count.
    """
    split = split_report_lines(lines, sep)
    good = (F.col("line") != "") & (F.col("_fields") == len(REPORT_COLUMNS))
    keep = [c for c in lines.columns if c != "line"]
    rows = split.where(good).select(*keep, *REPORT_COLUMNS)
    quarantine = split.where(~good).select(
        *keep, "line", F.when(F.col("line") != "", F.col("_fields")).otherwise(0).alias("field_count")
    )
    return rows, quarantine


def repair_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend stored report lines whose missing routes were written as one field of comma-joined NULLs.

    Returns ``(readable, unreadable)``: the lines that have 23 fields, mended where needed and marked by
    ``repaired``, and the other lines as they were.
    """
    mended = F.transform(F.split("line", r"\|", -1), lambda f: F.when(f.rlike(r"\ANULL(,NULL)+\z"), F.translate(f, ",", "|")).otherwise(f))
    split = lines.withColumn("_mended", F.array_join(mended, "|"))
    good = F.size(F.split("_mended", r"\|", -1)) == len(REPORT_COLUMNS)
    readable = split.where(good).withColumn("repaired", F.col("_mended") != F.col("line")).withColumn("line", F.col("_mended")).drop("_mended")
    return readable, split.where(~F.coalesce(good, F.lit(False))).drop("_mended")


def read_report_text(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read report text lines back into the 23 typed columns."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    rows, _ = parse_report_lines(lines, sep)
    return rows


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite the final report CSV (header, ``NULL`` for missing values)."""
    report.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def append_report(report: DataFrame, path: str) -> None:
    """Append report rows to an accumulating CSV folder; earlier files stay as they are.

    Times keep their microseconds (``yyyy-MM-dd HH:mm:ss.SSSSSS``).
    """
    report.write.mode("append").options(**HISTORY_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV folder written by :func:`write_report`."""
    return spark.read.schema(REPORT_SCHEMA).options(**REPORT_CSV_OPTIONS).csv(path)


def read_report_history(spark: SparkSession, path: str) -> DataFrame:
    """Read an accumulated, request-tagged report folder written by :func:`append_report`."""
    schema = T.StructType([T.StructField("request_id", T.LongType(), True), *REPORT_SCHEMA.fields])
    return spark.read.schema(schema).options(**HISTORY_CSV_OPTIONS).csv(path)


def export_ranking(ranking: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ranking in long form as exactly one CSV file."""
    out = ranking.select("rank", "startcell", "endcell", "count").coalesce(1)
    out.write.mode("overwrite").options(header="true").csv(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RANKING_SCHEMA).options(header="true").csv(path)


def write_run_audit(spark: SparkSession, path: str, started_at: str | dt.datetime | None = None) -> None:
    """Overwrite the audit file with the job start, to the millisecond.

    ``started_at`` None stamps the current time.
    """
    stamp = spark.range(1).select(F.date_format(instant(started_at), AUDIT_TIME_FORMAT).alias("JobStartTime"))
    stamp.coalesce(1).write.mode("overwrite").csv(path)


def read_run_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit stamp as text column ``JobStartTime``."""
    return spark.read.schema("JobStartTime string").csv(path)
