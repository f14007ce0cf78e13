"""Route labels.

An exact route end is labelled ``"<latitude> <longitude>"``, latitude first,
each number written as the shortest decimal text that reads back as the same
double with at least one digit after the point (``40.75``, ``-73.99``,
``41.0``).  Spark's double-to-string cast produces exactly that for the
magnitudes of map coordinates.

A grid cell is labelled ``"<east>.<south>"`` with both indices 1-based.  The
labels are text: ``1.1`` and ``1.10`` are different cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_label(latitude: Column, longitude: Column) -> Column:
    return F.concat(latitude.cast("string"), F.lit(" "), longitude.cast("string"))


def pickup_label() -> Column:
    return point_label(F.col("pickup_latitude"), F.col("pickup_longitude"))


def dropoff_label() -> Column:
    return point_label(F.col("dropoff_latitude"), F.col("dropoff_longitude"))


def cell_label(east_index: Column, south_index: Column) -> Column:
    return F.concat(east_index.cast("string"), F.lit("."), south_index.cast("string"))
