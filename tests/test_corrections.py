"""Published rankings are corrected only where late trips changed them."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.config import LATENESS_SECONDS
from cabflow.operators.cleaning import clean_grid_trips
from cabflow.plans.corrections import corrected_windows, write_corrected_windows
from cabflow.plans.flagship import top_routes_every_window
from cabflow.sources import tables


def test_only_windows_that_differ_are_written(spark, sf0001, scratch):
    trips = tables.taxi_trips(spark, sf0001).cache()
    whole = top_routes_every_window(trips).cache()
    latest = clean_grid_trips(trips).agg(F.max("dropoff_datetime")).first()[0]
    closed = whole.where(F.col("window_end") <= F.lit(latest - dt.timedelta(seconds=LATENESS_SECONDS))).cache()
    assert corrected_windows(trips, whole).count() == 0

    starts = [r[0] for r in closed.select("window_start").distinct().orderBy("window_start").limit(3).collect()]
    missing, short, miscounted = (F.lit(s) for s in starts)
    start = F.col("window_start")
    published = closed.where(start != missing).where((start != short) | (F.col("rank") > 1))
    published = published.withColumn("count", F.when((start == miscounted) & (F.col("rank") == 2), 0).otherwise(F.col("count")))
    got = write_corrected_windows(trips, published, f"{scratch}/corrections")
    rows = {(r.window_start, r.rank): r for r in got.collect()}
    want = {(r.window_start, r.rank): r for r in closed.where(start.isin(starts)).collect()}
    assert {k: (r.startcell, r.endcell, r["count"]) for k, r in rows.items()} == {k: (r.startcell, r.endcell, r["count"]) for k, r in want.items()}
    assert all(r.published_count is None for (s, _), r in rows.items() if s == starts[0])
    assert rows[starts[1], 1].published_startcell is None and rows[starts[2], 2].published_count == 0
