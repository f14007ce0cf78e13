"""Propose taxi stands close to where passengers are picked up."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.session import work_path

SITES = 20
ATTEMPTS = 5


def taxi_stand_sites(trips: DataFrame, sites: int = SITES, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Place ``sites`` stands by k-means over the pickups of clean in-grid trips, the busiest first.

    Distances count in grid cells. Equal pickups are one weighted point. If there are no more
    different points than sites, each point is a site.
    """
    spark = trips.sparkSession
    path = work_path(spark, "pickup_points")
    east, north = (F.col("longitude") - grid.west) / grid.lon_step, (F.col("latitude") - grid.south) / grid.lat_step
    counted = trips.groupBy(F.col("pickup_latitude").alias("latitude"), F.col("pickup_longitude").alias("longitude")).agg(F.count("*").alias("pickups"))
    counted.withColumns({"east": east, "north": north}).write.parquet(path)
    points = spark.read.parquet(path)
    if points.limit(sites + 1).count() <= sites:
        placed = points
    else:
        placed = _cluster(VectorAssembler(inputCols=["east", "north"], outputCol="place").transform(points), sites, grid)
    ranked = F.row_number().over(Window.orderBy(F.desc("pickups"), "latitude", "longitude"))  # over the sites only
    return placed.select(ranked.alias("site"), "latitude", "longitude", "pickups")


def _cluster(points: DataFrame, sites: int, grid: Grid) -> DataFrame:
    """The centres of ``sites`` clusters; starts anew if one ends up without a pickup."""
    for seed in range(1, ATTEMPTS + 1):
        means = KMeans(k=sites, featuresCol="place", weightCol="pickups", maxIter=300, tol=1e-3, seed=seed)
        model = means.fit(points)
        sizes = {r["prediction"]: r["pickups"] for r in model.transform(points).groupBy("prediction").agg(F.sum("pickups").alias("pickups")).collect()}
        if len(sizes) == sites:
            break
    rows = [
        (float(north * grid.lat_step + grid.south), float(east * grid.lon_step + grid.west), sizes[k])
        for k, (east, north) in enumerate(model.clusterCenters())
        if k in sizes
    ]
    return points.sparkSession.createDataFrame(rows, "latitude double, longitude double, pickups long")
