import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID as G
from cabflow.operators import grid as grid_ops
from cabflow.operators.report import ranking_slots, report_line
from cabflow.operators.routes import rank_routes, route_counts
from cabflow.plans import flagship
from cabflow.schema import REPORT_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from cabflow.sources import tables
from cabflow.sources.trips import read_trip_feed
from tests.edge_trips import write_edge_csv

T0 = dt.datetime(2013, 1, 1, 12, 0)


def trip(plat, plon, dlat, dlon, minute=0, name="m"):
    row = dict(
        medallion=name, hack_license="h", pickup_datetime=T0 + dt.timedelta(minutes=minute),
        dropoff_datetime=T0 + dt.timedelta(minutes=minute + 5), trip_time_in_secs=300,
        trip_distance=1.0, pickup_longitude=plon, pickup_latitude=plat, dropoff_longitude=dlon,
        dropoff_latitude=dlat, payment_type="CSH", fare_amount=5.0, surcharge=0.0, mta_tax=0.0,
        tip_amount=0.0, tolls_amount=0.0, total_amount=5.0,
    )
    return tuple(row[c] for c in TRIP_COLUMNS)


def test_grid_corners_and_labels(spark):
    points = [
        (41.474937, -74.913585, "1.1"),
        (G.north, G.west, "1.1"),
        (41.447988, -74.902222, "3.7"),
        (G.south, G.east, "300.300"),
    ]
    rows = [trip(lat, lon, 40.75, -73.99) for lat, lon, _ in points]
    df = grid_ops.assign_cells(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert [r.startcell for r in df.collect()] == [p[2] for p in points]
    assert grid_ops.within_grid(spark.createDataFrame(rows, TRIP_SCHEMA)).count() == 4


def test_grid_map_lookup_agrees_with_arithmetic(spark, sf001):
    trips = flagship.windowed_trips(tables.taxi_trips(spark, sf001)).clean
    by_map = grid_ops.cells_from_grid_map(trips, tables.grid_cells(spark, sf001))
    by_rule = grid_ops.assign_cells(trips)
    assert by_map.count() == by_rule.count()
    assert by_map.exceptAll(by_rule).count() == 0


def test_edge_routes_by_coordinates_and_cells(spark, scratch):
    trips = read_trip_feed(spark, write_edge_csv(scratch))
    coords = {(r.startcell, r.endcell): r["count"] for r in flagship.top_routes(trips).collect()}
    assert len(coords) == 5
    assert coords[("40.758 -73.9855", "40.6413 -73.7781")] == 2
    cells = {(r.startcell, r.endcell): r["count"] for r in flagship.top_routes(trips, key="cell").collect()}
    assert cells == {
        ("164.161", "201.187"): 3,
        ("164.161", "167.155"): 1,
        ("167.155", "201.187"): 1,
        ("201.187", "164.161"): 1,
    }


@pytest.mark.parametrize("n_routes", [0, 1, 9, 10, 11])
def test_report_pads_missing_ranks(spark, n_routes):
    rows = [trip(40.70 + i / 1000, -73.99, 40.80, -73.95 - i / 1000, name=f"r{i}") for i in range(n_routes)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    ranking = flagship.top_routes(trips)
    assert ranking.count() == min(n_routes, 10)
    report = flagship.routes_report_of(trips, "2013-01-01 12:30:00.900", "2013-01-01 12:30:02.100")
    row = report.collect()
    assert len(row) == 1 and report.columns == REPORT_COLUMNS
    labels = [row[0][f"start_cell_id_{i}"] for i in range(1, 11)]
    assert sum(x is not None for x in labels) == min(n_routes, 10)
    assert row[0]["delay_in_sec"] == 2
    if n_routes == 0:
        assert row[0]["pickup_datetime"] is None
    line = report_line(report).first()["line"]
    assert len(line.split("|")) == 23
    slots = ranking_slots(ranking).first()
    assert (slots.found, slots.missing) == (min(n_routes, 10), 10 - min(n_routes, 10))


def test_ties_break_on_coordinates_and_ignore_partitioning(spark):
    rows = [trip(40.75, round(-73.99 + i / 100, 2), 40.80, -73.95) for i in range(5)] * 2
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    expected = [r.asDict() for r in rank_routes(route_counts(trips), 3).collect()]
    assert [r["startcell"] for r in expected] == ["40.75 -73.99", "40.75 -73.98", "40.75 -73.97"]
    shuffled = trips.repartition(7).orderBy(F.rand(3))
    assert [r.asDict() for r in rank_routes(route_counts(shuffled), 3).collect()] == expected


def test_empty_input_gives_one_report_row(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    assert flagship.top_routes(empty).count() == 0
    funnel = flagship.cleaning_funnel(empty).first()
    assert funnel.raw_rows == 0 and funnel.window_start is None and funnel.cell_routes == 0
    report = flagship.routes_report_of(empty, "2013-01-01 00:00:00", "2013-01-01 00:00:05")
    assert report.count() == 1


def test_live_window_ignores_latest_dropoff(spark):
    rows = [trip(40.75, -73.99, 40.80, -73.95, minute=m) for m in (0, 10, 100)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    live = flagship.top_routes(trips, live_flag="Y", as_of="2013-01-01 12:30:00")
    assert live.first()["count"] == 2
    assert flagship.top_routes(trips, live_flag="y", as_of="2013-01-01 12:30:00").first()["count"] == 1
    assert flagship.top_routes(trips, live_flag="Y", as_of="2014-01-01 00:00:00").count() == 0


def test_grid_map_lookup_on_box_edges_matches_brute_force(spark, sf001):
    cells = tables.grid_cells(spark, sf001)
    picked = cells.where(F.col("cell_id").isin("1.1", "2.1", "150.150", "151.150", "300.1", "1.300", "300.300", "299.300"))
    corners = [
        (r.north, r.west) for r in picked.collect()
    ] + [(r.south, r.east) for r in picked.collect()] + [((r.north + r.south) / 2, r.west) for r in picked.collect()]
    rows = [trip(lat, lon, lat, lon) for lat, lon in corners]
    trips = grid_ops.within_grid(spark.createDataFrame(rows, TRIP_SCHEMA))
    by_map = grid_ops.cells_from_grid_map(trips, cells).select("pickup_latitude", "pickup_longitude", "startcell")
    size = G.size
    holds = (
        (F.col("pickup_longitude") >= F.col("west"))
        & ((F.col("pickup_longitude") < F.col("east")) | ((F.col("cell_east") == size) & (F.col("pickup_longitude") <= F.col("east"))))
        & (F.col("pickup_latitude") <= F.col("north"))
        & ((F.col("pickup_latitude") > F.col("south")) | ((F.col("cell_south") == size) & (F.col("pickup_latitude") >= F.col("south"))))
    )
    brute = trips.crossJoin(cells).where(holds).select(
        "pickup_latitude", "pickup_longitude", F.col("cell_id").alias("startcell")
    )
    assert trips.count() == len(rows)
    assert sorted(by_map.collect()) == sorted(brute.collect())
