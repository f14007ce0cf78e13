"""Many overlapping report windows against a plain count of each."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cabflow.operators.requests import deal_trips, window_route_counts
from cabflow.schema import COORD_KEY

BASE = dt.datetime(2013, 3, 12, 10)


def at(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def test_overlapping_windows_count_each_trip_once(spark):
    # Trips of 1 to 95 minutes, some with the pickup after the drop-off, on three routes.
    trips = [(at(7 * i % 240), at((7 * i + 13 * i % 95 - 20) % 260), -74.0, 40.7, -73.9, 40.7 + i % 3 / 10) for i in range(300)]
    windows = [(at(start), at(start + length), False) for start in range(0, 200, 10) for length in (0, 5, 30, 60, 150)]
    counted = window_route_counts(
        spark.createDataFrame(trips, ["pickup_datetime", "dropoff_datetime", *COORD_KEY]),
        spark.createDataFrame(windows, ["window_start", "window_end", "cell"]),
    )
    got = {(r[0], r[1], r[2]): r[3] for r in counted.select("window_start", "window_end", "dropoff_latitude", "count").collect()}
    expected = Counter((s, e, t[5]) for s, e, _ in windows for t in trips if s <= t[0] <= e and s <= t[1] <= e)
    assert got == dict(expected)


def test_cell_windows_count_cells(spark):
    trips = spark.createDataFrame([(at(1), at(9), -74.0, 40.7, -73.9, 40.8), (at(2), at(8), -74.0, 40.7, -73.9, 40.8)], ["pickup_datetime", "dropoff_datetime", *COORD_KEY])
    windows = spark.createDataFrame([(at(0), at(30), True), (at(-90), at(90), True)], ["window_start", "window_end", "cell"])
    rows = window_route_counts(trips, windows).where(F.col("startcell").rlike(r"^\d+\.\d+$")).collect()
    assert sorted(r["count"] for r in rows) == [2, 2]


def test_only_leading_routes_of_a_window_are_passed_on(spark):
    # Forty routes of one trip each, and one of two trips: ties go to the smaller coordinates.
    trips = [(at(i % 20), at(i % 20 + 5), -74.0, 40.7, -73.9, 40.7 + i % 41 / 1000) for i in range(42)]
    windows = [(at(-start), at(30 + start), False, 3) for start in range(50)]
    counted = window_route_counts(
        spark.createDataFrame(trips, ["pickup_datetime", "dropoff_datetime", *COORD_KEY]),
        spark.createDataFrame(windows, ["window_start", "window_end", "cell", "k"]),
        k="k",
    )
    rows = counted.groupBy("window_start").agg(F.sort_array(F.collect_list(F.struct("dropoff_latitude", "count"))).alias("routes")).collect()
    assert len(rows) == 50
    assert {tuple(map(tuple, r["routes"])) for r in rows} == {((40.7, 2), (40.7 + 1 / 1000, 1), (40.7 + 2 / 1000, 1))}


def test_leading_cell_routes_come_with_full_counts(spark):
    # Two trips between one pair of cells and one between another, in forty windows that overlap.
    ends = [(-74.0, 40.7, -73.9, 40.8), (-74.0, 40.7, -73.9, 40.8), (-73.9, 40.8, -74.0, 40.7)]
    trips = spark.createDataFrame([(at(1 + i), at(9 + i), *route) for i, route in enumerate(ends)], ["pickup_datetime", "dropoff_datetime", *COORD_KEY])
    windows = spark.createDataFrame([(at(-start), at(30), True, 1) for start in range(40)], ["window_start", "window_end", "cell", "k"])
    rows = window_route_counts(trips, windows, k="k").collect()
    assert [r["count"] for r in rows] == [2] * 40


def test_exact_and_cell_windows_share_each_trip(spark):
    # Ends on whole millionths of a degree, between them, and missing: all come through the shuffle as they were.
    ends = [(-73.985501, 40.758003, -73.7781, 40.6413), (-74.0 + 1 / 3e5, 40.7, -73.9, 40.7 + 1e-9), (-74.913585, None, -73.9, 40.8)]
    near = spark.createDataFrame([(0, 10 * i, 10 * i + 5, *e) for i, e in enumerate(ends)], f"part long, earlier long, later long, {', '.join(c + ' double' for c in COORD_KEY)}")
    assert sorted(tuple(r) for r in deal_trips(near, 7).select("earlier", *COORD_KEY).collect()) == [(10 * i, *e) for i, e in enumerate(ends)]

    trips = spark.createDataFrame([(at(1), at(9), *ends[0]), (at(2), at(8), *ends[1]), (at(3), at(8), *ends[1])], ["pickup_datetime", "dropoff_datetime", *COORD_KEY])
    windows = spark.createDataFrame([(at(0), at(30), cell) for cell in (True, False)], ["window_start", "window_end", "cell"])
    counted = window_route_counts(trips, windows)
    assert {tuple(r[c] for c in COORD_KEY): r["count"] for r in counted.where("not cell").collect()} == {ends[0]: 1, ends[1]: 2}
    assert sorted(r["count"] for r in counted.where("cell and pickup_longitude is null").collect()) == [1, 2]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "startcell" not in plan.split("RepartitionByExpression")[1]
