"""Totals per route follow the trip store, however its files are loaded and whatever breaks off."""

import pytest
from pyspark.sql import functions as F

from cabflow.schema import COORD_KEY
from cabflow.sources import route_totals, tables
from cabflow.sources.route_totals import read_route_totals, update_route_totals
from cabflow.sources.trip_store import load_trip_store, read_trip_store


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_totals_equal_a_recount_after_every_load(spark, sf0001, scratch, monkeypatch):
    lines = tables.trip_lines(spark, sf0001)
    middle = lines.select(F.sort_array(F.collect_set("source_file")).alias("f")).select(F.expr("f[size(f) div 2]")).first()[0]
    store, totals = f"{scratch}/store", f"{scratch}/totals"
    assert read_route_totals(spark, totals).count() == 0

    def check():
        recount = read_trip_store(spark, store).groupBy(*COORD_KEY).agg(F.count("*"), F.sum(F.col("total_amount").cast("decimal(28,10)")).cast("double"), F.max("dropoff_datetime"))
        assert rows(read_route_totals(spark, totals)) == rows(recount)

    load_trip_store(lines.where(F.col("source_file") < middle), store)
    update_route_totals(spark, store, totals)
    check()
    before = rows(read_route_totals(spark, totals))

    load_trip_store(lines, store)
    with monkeypatch.context() as broken:  # breaks off after the new totals are written
        broken.setattr(route_totals.F, "collect_list", lambda name: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_route_totals(spark, store, totals)
    assert rows(read_route_totals(spark, totals)) == before
    for _ in range(2):  # the second update finds nothing new
        update_route_totals(spark, store, totals)
        check()
    assert len(before) < read_route_totals(spark, totals).count()
