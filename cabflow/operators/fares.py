"""Learn what trips cost from where and when they go, and quote fares."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, Grid
from cabflow.operators.windows import replay_bounds
from cabflow.schema import COORD_KEY

LEARN_UNTIL_HOURS = 6


def fare_pipeline(grid: Grid = DEFAULT_GRID) -> Pipeline:
    """A fare grows with the way and depends on the hour. Huber's loss keeps grossly wrong fares from bending it."""
    east = f"abs(dropoff_longitude - pickup_longitude) / {grid.lon_step!r}"
    north = f"abs(dropoff_latitude - pickup_latitude) / {grid.lat_step!r}"
    clock = "2 * pi() * (hour(pickup_datetime) + minute(pickup_datetime) / 60) / 24"
    measures = SQLTransformer(statement=f"select *, {east} as way_east, {north} as way_north, sqrt(pow({east}, 2) + pow({north}, 2)) as way, sin({clock}) as clock_sine, cos({clock}) as clock_cosine from __THIS__")
    joined = VectorAssembler(inputCols=["way_east", "way_north", "way", "clock_sine", "clock_cosine"], outputCol="measures")
    line = LinearRegression(featuresCol="measures", labelCol="fare_amount", predictionCol="quoted_fare", loss="huber", epsilon=1.35, maxIter=200)
    return Pipeline(stages=[measures, joined, line])


def learn_fares(trips: DataFrame, path: str, grid: Grid = DEFAULT_GRID) -> None:
    """Fit fares on clean trips and save the model to ``path``. Trips without a finite fare or a pickup time are left out."""
    usable = trips.where("pickup_datetime is not null and abs(fare_amount) < double('infinity')")
    fare_pipeline(grid).fit(usable).write().save(path)


def quote_fares(trips: DataFrame, path: str) -> DataFrame:
    """Add ``quoted_fare`` to trips, from a model that ``learn_fares`` saved."""
    columns = [F.col(name) for name in trips.columns if name != "quoted_fare"]
    return PipelineModel.load(path).transform(trips.drop("quoted_fare")).select(*columns, "quoted_fare")


def quote_latest_fares(trips: DataFrame, path: str, hours: int = LEARN_UNTIL_HOURS, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Learn from the trips up to ``hours`` before the latest drop-off, save the model to ``path``, and quote the later ones.

    ``trips`` are clean trips within the grid; those without a fare are left out. Returns pickup_datetime, both points, fare_amount and
    quoted_fare, one row for each later trip. A quote depends only on a trip's pickup time and points. With no trip to learn from, no model is saved and quotes are 0.
    """
    known = trips.where("fare_amount is not null")
    split = replay_bounds(trips).end - F.make_dt_interval(hours=F.lit(hours))
    learned, later = known.where(F.col("dropoff_datetime") <= split), known.where(F.col("dropoff_datetime") > split)
    later = later.select("pickup_datetime", *COORD_KEY, "fare_amount")
    if learned.isEmpty():
        return later.withColumn("quoted_fare", F.lit(0.0))
    learn_fares(learned, path, grid)
    return quote_fares(later, path)
