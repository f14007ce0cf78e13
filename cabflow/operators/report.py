"""The 23-column route report and its text form.

The report is one row: the window bounds, the start and end labels of ranks
1 to 10 (null past the last route), and the job's elapsed seconds.  The
ranking (at most k rows) is folded into one sorted array by a global
aggregate, which always yields exactly one row, also for an empty ranking;
``get`` returns null past the array's end, which pads missing ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.clock import REPORT_TIME_FORMAT
from cabflow.schema import REPORT_COLUMNS, REPORT_SLOTS


def ranking_array(ranking: DataFrame) -> Column:
    """Aggregate expression: the ranking as an array of structs sorted by rank."""
    return F.array_sort(F.collect_list(F.struct("rank", "startcell", "endcell", "count")))


def spread_ranking(routes: Column, slots: int = REPORT_SLOTS) -> list[Column]:
    """The 2 x ``slots`` label columns from a rank-sorted array of routes."""
    cols = []
    for i in range(slots):
        item = F.get(routes, i)
        cols.append(item["startcell"].alias(f"start_cell_id_{i + 1}"))
        cols.append(item["endcell"].alias(f"end_cell_id_{i + 1}"))
    return cols


def routes_report(
    ranking: DataFrame, window_start: Column, window_end: Column, delay: Column
) -> DataFrame:
    """One 23-column report row from a ranking, the window bounds and the delay."""
    folded = ranking.agg(ranking_array(ranking).alias("_routes"))
    return folded.select(
        window_start.cast("timestamp").alias("pickup_datetime"),
        window_end.cast("timestamp").alias("dropoff_datetime"),
        *spread_ranking(F.col("_routes")),
        delay.cast("bigint").alias("delay_in_sec"),
    )


def report_line(report: DataFrame, sep: str = "|") -> DataFrame:
    """Render each report row as one delimited line, nulls as ``NULL``.

    ``array_join`` with a null replacement keeps every field in its position,
    so the line always has 23 fields (``concat_ws`` would skip nulls).
    """
    fields = []
    for name in REPORT_COLUMNS:
        col = F.col(name)
        if name in ("pickup_datetime", "dropoff_datetime"):
            col = F.date_format(col, REPORT_TIME_FORMAT)
        fields.append(col.cast("string"))
    return report.select(F.array_join(F.array(*fields), sep, "NULL").alias("line"))


def ranking_slots(ranking: DataFrame, slots: int = REPORT_SLOTS) -> DataFrame:
    """How many of the report's slots the ranking fills, and how many stay empty."""
    found = F.count(F.lit(1))
    return ranking.agg(found.alias("found"), (F.lit(slots) - found).alias("missing"))
