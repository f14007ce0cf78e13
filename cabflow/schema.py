"""Record layouts shared by every reader, operator and writer."""

from pyspark.sql import types as T

# The 17 trip fields, in the order the trip feed writes them.
TRIP_COLUMNS = [
    "medallion",
    "hack_license",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

_TRIP_TYPES = {
    "medallion": T.StringType(),
    "hack_license": T.StringType(),
    "pickup_datetime": T.TimestampType(),
    "dropoff_datetime": T.TimestampType(),
    "trip_time_in_secs": T.IntegerType(),
    "trip_distance": T.DoubleType(),
    "pickup_longitude": T.DoubleType(),
    "pickup_latitude": T.DoubleType(),
    "dropoff_longitude": T.DoubleType(),
    "dropoff_latitude": T.DoubleType(),
    "payment_type": T.StringType(),
    "fare_amount": T.DoubleType(),
    "surcharge": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "total_amount": T.DoubleType(),
}

TRIP_SCHEMA = T.StructType([T.StructField(c, _TRIP_TYPES[c], True) for c in TRIP_COLUMNS])

# The same 17 names with every field as text, for strict parsing of raw feeds.
TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRIP_COLUMNS])


def trip_type(name: str) -> T.DataType:
    return _TRIP_TYPES[name]


# The exact route key: a directed pair of points.
COORD_KEY = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
CELL_KEY = ["startcell", "endcell"]

REPORT_SLOTS = 10

# The 23 report columns: window bounds, ten (start, end) route labels, delay.
REPORT_LABEL_COLUMNS = [
    name
    for i in range(1, REPORT_SLOTS + 1)
    for name in (f"start_cell_id_{i}", f"end_cell_id_{i}")
]
REPORT_COLUMNS = ["pickup_datetime", "dropoff_datetime", *REPORT_LABEL_COLUMNS, "delay_in_sec"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampType(), True),
        T.StructField("dropoff_datetime", T.TimestampType(), True),
        *[T.StructField(c, T.StringType(), True) for c in REPORT_LABEL_COLUMNS],
        T.StructField("delay_in_sec", T.LongType(), True),
    ]
)

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("startcell", T.StringType(), True),
        T.StructField("endcell", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)

GRID_MAP_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.StringType(), False),
        T.StructField("cell_east", T.IntegerType(), False),
        T.StructField("cell_south", T.IntegerType(), False),
        T.StructField("west", T.DoubleType(), False),
        T.StructField("east", T.DoubleType(), False),
        T.StructField("north", T.DoubleType(), False),
        T.StructField("south", T.DoubleType(), False),
    ]
)

TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
