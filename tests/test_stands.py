"""Taxi stands lie amid their pickups and much closer to them than a single centre."""

import numpy as np
import pytest

from cabflow.config import DEFAULT_GRID as GRID
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.stands import taxi_stand_sites
from cabflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stands_lie_amid_their_pickups(spark, data_dir, folder):
    trips = clean_grid_trips(tables.taxi_trips(spark, f"{data_dir}/{folder}"))
    sites = taxi_stand_sites(trips).toPandas()
    cells = np.array([GRID.lat_step, GRID.lon_step])
    points = trips.select("pickup_latitude", "pickup_longitude").toPandas().to_numpy() / cells
    places = sites[["latitude", "longitude"]].to_numpy() / cells
    squares = ((points[:, None] - places) ** 2).sum(2)
    nearest = squares.argmin(1)
    assert len(sites) == 20 and list(sites["site"]) == list(range(1, 21))
    assert sites["pickups"].is_monotonic_decreasing
    assert list(np.bincount(nearest, minlength=20)) == list(sites["pickups"])
    for k in range(20):
        assert np.linalg.norm(points[nearest == k].mean(0) - places[k]) < 0.1
    assert squares.min(1).sum() <= ((points - points.mean(0)) ** 2).sum() / 5


def test_few_points_are_sites_themselves(spark):
    trips = spark.createDataFrame([(40.7, -74.0), (40.7, -74.0), (40.8, -73.9)], ["pickup_latitude", "pickup_longitude"])
    assert [tuple(r) for r in taxi_stand_sites(trips).collect()] == [(1, 40.7, -74.0, 2), (2, 40.8, -73.9, 1)]
    assert taxi_stand_sites(trips.limit(0)).count() == 0
