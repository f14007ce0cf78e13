"""The trip store grows by file and never holds a trip twice; mended reports stay mended."""

from pyspark.sql import functions as F

from cabflow.sources import tables
from cabflow.sources.reports import parse_report_lines, repair_report_lines
from cabflow.sources.trip_store import load_trip_store, read_trip_store


def stored(spark, store):
    return sorted(map(str, read_trip_store(spark, store).collect()))


def test_loads_in_parts_and_at_once_give_the_same_store(spark, sf0001, scratch):
    lines = tables.trip_lines(spark, sf0001)
    middle = lines.select(F.sort_array(F.collect_set("source_file")).alias("f")).select(F.expr("f[size(f) div 2]")).first()[0]
    load_trip_store(lines, f"{scratch}/once")
    load_trip_store(lines.where(F.col("source_file") < middle), f"{scratch}/parts")
    first = stored(spark, f"{scratch}/parts")
    load_trip_store(lines, f"{scratch}/parts")  # holds the files of the first load again
    parts = stored(spark, f"{scratch}/parts")
    assert 0 < len(first) < len(parts)
    assert parts == stored(spark, f"{scratch}/once")
    load_trip_store(lines, f"{scratch}/parts")
    assert stored(spark, f"{scratch}/parts") == parts


def test_mended_reports_are_readable_and_stay_as_they_are(spark):
    filled = "2013-03-12 10:00:00|2013-03-12 10:30:00|" + "|".join(["1.1|2.2"] * 8)
    lines = spark.createDataFrame([(1, f"{filled}|NULL,NULL,NULL,NULL|2"), (2, f"{filled}|NULL|NULL|NULL|NULL|2"), (3, f"{filled}|2"), (4, ""), (5, None)], "line_id long, line string")
    readable, unreadable = repair_report_lines(lines)
    assert {r["line_id"]: r["repaired"] for r in readable.collect()} == {1: True, 2: False}
    assert len({r["line"] for r in readable.collect()}) == 1
    assert sorted(r["line_id"] for r in unreadable.collect()) == [3, 4, 5]
    again, rest = repair_report_lines(readable.drop("repaired"))
    assert again.where("repaired").count() == rest.count() == 0
    assert parse_report_lines(readable.select("line_id", "line"))[0].count() == 2
