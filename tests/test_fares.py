"""Fare quotes are close, depend on the way alone, and come from a saved model."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators.cleaning import clean_grid_trips
from cabflow.operators.fares import quote_fares, quote_latest_fares
from cabflow.sources import tables

WAY = ["pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


@pytest.fixture(scope="module")
def trips(spark, sf001):
    trips = clean_grid_trips(tables.taxi_trips(spark, sf001)).cache()
    yield trips
    trips.unpersist()


def test_quotes_are_much_closer_than_the_median_fare(spark, trips, scratch):
    quoted = quote_latest_fares(trips, f"{scratch}/model").toPandas()
    split = trips.agg(F.max("dropoff_datetime") - F.expr("interval 6 hours")).first()[0]
    known = trips.where("fare_amount is not null")
    learned = known.where(F.col("dropoff_datetime") <= F.lit(split))
    assert len(quoted) == known.count() - learned.count() > 100
    typical = learned.agg(F.median("fare_amount")).first()[0]
    assert quoted["quoted_fare"].notna().all()
    assert (quoted["quoted_fare"] - quoted["fare_amount"]).abs().median() <= 0.6 * (typical - quoted["fare_amount"]).abs().median()
    assert (quoted.groupby(WAY)["quoted_fare"].nunique() == 1).all()

    # The saved model gives the same quotes, whatever the later trips cost.
    raised = trips.where(F.col("dropoff_datetime") > F.lit(split)).where("fare_amount is not null").withColumn("fare_amount", F.col("fare_amount") * 100)
    again = quote_fares(raised, f"{scratch}/model").toPandas()
    assert sorted(again["quoted_fare"]) == sorted(quoted["quoted_fare"])


def test_without_earlier_trips_quotes_are_zero(spark, trips, scratch):
    late = trips.where("fare_amount is not null").limit(1)
    assert [r.quoted_fare for r in quote_latest_fares(late, f"{scratch}/model").collect()] == [0.0]
    assert quote_latest_fares(trips.limit(0), f"{scratch}/none").count() == 0
