import datetime as dt

from pyspark.sql import functions as F

from cabflow.operators.cleaning import clean_predicate
from cabflow.operators.grid import grid_predicate
from cabflow.operators.windows import latest_dropoff_micros, latest_kept_dropoff_micros
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA


def trip(dropoff, lon=-73.99):
    row = dict(
        medallion="m", hack_license="h", pickup_datetime=dropoff - dt.timedelta(minutes=5), dropoff_datetime=dropoff,
        trip_time_in_secs=300, trip_distance=1.0, pickup_longitude=lon, pickup_latitude=40.75,
        dropoff_longitude=-73.95, dropoff_latitude=40.80, payment_type="CSH", fare_amount=5.0, surcharge=0.0,
        mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0, total_amount=5.0,
    )
    return tuple(row[c] for c in TRIP_COLUMNS)


def test_tail_search_skips_late_rejected_rows(spark):
    t = dt.datetime(2013, 3, 1, 12, 0)
    rows = [trip(t + dt.timedelta(minutes=i)) for i in range(50)]
    # Rejected rows (zero longitude) with drop-offs far after every clean trip.
    rows += [trip(dt.datetime(2099, 1, 1), lon=0.0), trip(t + dt.timedelta(days=3), lon=0.0)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA).repartition(4)
    keep = clean_predicate() & grid_predicate()
    expected = latest_dropoff_micros(trips.where(keep))
    assert latest_kept_dropoff_micros(trips, keep) == expected
    assert latest_kept_dropoff_micros(trips, keep, first_tail_minutes=1) == expected
    assert latest_kept_dropoff_micros(trips.where(F.lit(False)), keep) is None
    assert latest_kept_dropoff_micros(trips, keep & F.lit(False)) is None
