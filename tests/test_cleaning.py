import pytest
from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.plans import flagship
from cabflow.schema import TRIP_COLUMNS
from cabflow.sources.trips import read_trip_feed
from tests.edge_trips import write_edge_csv


@pytest.fixture()
def edge(spark, scratch):
    return read_trip_feed(spark, write_edge_csv(scratch))


def names(df):
    return sorted(r.medallion for r in df.select("medallion").collect())


def test_edge_rows_have_their_fates(edge):
    assert edge.count() == 17
    clean = cleaning.clean_trips(edge)
    assert names(clean) == ["r01", "r02", "r03", "r04", "r05", "r06", "r14", "r16"]
    grid = cleaning.clean_grid_trips(edge)
    assert names(grid) == ["r01", "r02", "r03", "r04", "r05", "r06", "r16"]
    window = flagship.windowed_trips(edge).trips
    assert names(window) == ["r01", "r02", "r03", "r04", "r05", "r16"]


def test_rejected_trips_partition_the_input(edge):
    rejected = cleaning.rejected_trips(edge)
    reasons = {r.medallion: r.reason for r in rejected.collect()}
    assert reasons == {
        "r07": "same_time",
        "r08": "bad_distance",
        "r09": "bad_total",
        "r10": "same_longitude",
        "r11": "same_latitude",
        "r12": "zero_coordinate",
        "r13": "missing_value",
        "r14": "outside_grid",
        "r15": "missing_value",
        "r17": "missing_value",
    }
    kept = cleaning.clean_grid_trips(edge)
    assert rejected.drop("reason").unionByName(kept).exceptAll(edge).count() == 0
    assert edge.exceptAll(rejected.drop("reason").unionByName(kept)).count() == 0


def test_rule_failure_counts(edge):
    counts = {r.rule: r.failed_rows for r in cleaning.rule_failure_counts(edge).collect()}
    # Each rule on its own; a null makes the rule unknown, which counts as failing.
    assert counts == {
        "nonzero_duration": 2,  # r07 equal times, r15 unparsable pickup
        "positive_distance": 1,  # r08
        "positive_total": 2,  # r09 negative, r17 missing
        "moved_longitude": 2,  # r10, r17
        "moved_latitude": 3,  # r11, r13, r17
        "nonzero_coordinates": 3,  # r12, r13, r17
        "within_grid": 4,  # r12, r13, r14, r17
    }


def test_nan_distance_passes_and_nan_coordinate_fails(spark):
    base = dict(
        medallion="m", hack_license="h", trip_time_in_secs=60, payment_type="CSH",
        fare_amount=1.0, surcharge=0.0, mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0, total_amount=5.0,
        pickup_longitude=-73.98, pickup_latitude=40.75, dropoff_longitude=-73.97, dropoff_latitude=40.76,
    )
    import datetime as dt

    rows = [
        {**base, "trip_distance": float("nan")},
        {**base, "trip_distance": 1.0, "pickup_latitude": float("nan")},
    ]
    for r in rows:
        r["pickup_datetime"] = dt.datetime(2013, 1, 1, 12, 0)
        r["dropoff_datetime"] = dt.datetime(2013, 1, 1, 12, 5)
    from cabflow.schema import TRIP_SCHEMA

    df = spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) for r in rows], TRIP_SCHEMA)
    assert cleaning.clean_trips(df).count() == 2
    assert cleaning.clean_grid_trips(df).count() == 1


def test_cleaning_is_idempotent(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    once = cleaning.clean_grid_trips(trips)
    twice = cleaning.clean_grid_trips(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    assert once.where(F.col("trip_distance").isNull()).count() == 0


def test_sql_view_cleaning_matches_dataframe_cleaning(spark, edge):
    view = cleaning.register_trips(edge, "edge_trips")
    by_sql = cleaning.clean_trips_sql(spark, view)
    assert by_sql.columns == TRIP_COLUMNS
    assert names(by_sql) == names(cleaning.clean_trips(edge))


def test_grid_map_reads_from_csv(spark, sf0001, scratch):
    from cabflow.sources import tables

    cells = tables.grid_cells(spark, sf0001)
    path = f"{scratch}/grid_csv"
    cells.write.option("header", "true").csv(path)
    back = tables.read_grid_map(spark, path, fmt="csv")
    assert back.count() == 90000
    assert back.exceptAll(cells).count() == 0
