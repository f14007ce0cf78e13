"""Feed validation: lines of the wrong shape or with fields their type cannot hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.parsing import field_is_bad, once, split_fields
from cabflow.schema import TRIP_COLUMNS, trip_type

_TYPED = [c for c in TRIP_COLUMNS if not isinstance(trip_type(c), T.StringType)]


def flag_trip_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with its field count and the names of its bad fields.

    ``bad_fields`` lists, in schema order, the typed columns whose field is
    present, non-empty and invalid under the feed parsing rules; text columns
    are never bad and empty fields are missing values, not faults.
    """
    checked = lines.where(F.col("line") != "").select(
        "line_id", "source_file", "line", once(split_fields(F.col("line")).alias("_f"))
    )
    flags = [
        F.when(field_is_bad(name, F.get(F.col("_f"), TRIP_COLUMNS.index(name))), F.lit(name))
        for name in _TYPED
    ]
    return checked.select(
        "line_id",
        "source_file",
        F.size("_f").cast("int").alias("field_count"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("bad_fields"),
        "line",
    )


def malformed_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines whose field count is not 17 or that hold at least one bad field (raw text kept)."""
    flagged = flag_trip_lines(lines)
    return flagged.where(
        (F.col("field_count") != len(TRIP_COLUMNS)) | (F.size("bad_fields") > 0)
    )
