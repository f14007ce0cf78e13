from pyspark.sql import functions as F

from cabflow.operators import sketches
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.routes import cell_route_counts, route_counts
from cabflow.operators.windows import sliding_windows
from cabflow.schema import COORD_KEY
from cabflow.sources import tables


def check_top(approx, exact, n):
    est = {(r.startcell, r.endcell): r.est_count for r in approx.collect()}
    true = {(r.startcell, r.endcell): r["count"] for r in exact.collect()}
    assert len(est) == min(10, len(true))
    tenth = sorted(true.values(), reverse=True)[min(10, len(true)) - 1]
    for route, value in est.items():
        assert route in true
        assert abs(value - true[route]) <= 0.001 * n
    for route, value in true.items():
        if value > tenth + 0.002 * n:
            assert route in est


def test_approx_top_routes_within_bounds(spark, sf001):
    trips = tables.taxi_trips(spark, sf001)
    clean = clean_grid_trips(trips)
    n = clean.count()
    check_top(sketches.approx_top_routes_all_time(trips), route_counts(clean), n)
    check_top(sketches.approx_top_routes_all_time(trips, key="cell"), cell_route_counts(clean), n)


def test_approx_distinct_within_five_percent(spark, sf001):
    trips = tables.taxi_trips(spark, sf001)
    approx = {r.window_start: (r.trips, r.approx_routes) for r in sketches.approx_distinct_routes_per_window(trips).collect()}
    framed = sliding_windows(clean_grid_trips(trips))
    exact = framed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct(*[F.col(c) for c in COORD_KEY]).alias("routes")
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        trips_n, est = approx[r.window_start]
        assert trips_n == r.trips and est <= trips_n
        assert abs(est - r.routes) <= 0.05 * r.routes


def test_saturated_sketch_still_fills_every_slot(spark):
    import datetime as dt

    from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA

    t0 = dt.datetime(2013, 1, 1, 12, 0)

    def trip(i, lon):
        row = dict(
            medallion="m", hack_license="h", pickup_datetime=t0, dropoff_datetime=t0 + dt.timedelta(minutes=5),
            trip_time_in_secs=300, trip_distance=1.0, pickup_longitude=lon, pickup_latitude=40.75,
            dropoff_longitude=-73.95, dropoff_latitude=40.80, payment_type="CSH", fare_amount=5.0,
            surcharge=0.0, mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0, total_amount=5.0,
        )
        return tuple(row[c] for c in TRIP_COLUMNS)

    # Made-up trips: three heavy routes and many routes seen once, beyond the sketch's capacity.
    rows = [trip(i, -74.0 + (i % 3) / 100) for i in range(600)] + [trip(i, -73.5 - i / 1e6) for i in range(3000)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA).repartition(4)
    top = sketches.approx_top_routes(trips, max_items_tracked=100).collect()
    assert len(top) == 10
    exact = {(r.startcell, r.endcell): r["count"] for r in route_counts(trips).collect()}
    heavy = {route for route, n in exact.items() if n == 200}
    assert {(r.startcell, r.endcell) for r in top[:3]} == heavy
    # The filled slots name existing light routes, each counted by a lower bound.
    for r in top[3:]:
        assert 1 <= r.est_count <= exact[(r.startcell, r.endcell)]
