from pyspark.sql import functions as F

from cabflow.functions import parsing
from cabflow.operators.validation import malformed_trip_lines
from cabflow.sources.reports import parse_report_lines
from cabflow.sources.trips import parse_trip_lines

GOOD = "A,B,2013-03-11 18:56:10,2013-03-11T19:00:01Z,231,8.14,-73.930835,40.806433,-73.997706,40.72779,CRD,24.5,1,0.5,5.22,0,31.22"


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("v")).first().v


def test_strict_timestamps(spark):
    assert one(spark, parsing.feed_timestamp, "2013-03-11 18:56:10") is not None
    assert one(spark, parsing.feed_timestamp, "2013-03-11T18:56:10Z") is not None
    for bad in ["2013-02-30 10:00:00", "2013-03-11", "03/12/2013 08:15", "not-a-time", "2013-03-11 24:00:00", " 2013-03-11 18:56:10"]:
        assert one(spark, parsing.feed_timestamp, bad) is None, bad


def test_strict_numbers(spark):
    assert one(spark, parsing.strict_int, "-12") == -12
    for bad in ["12.5", "+3", "99999999999", " 1", "1e3"]:
        assert one(spark, parsing.strict_int, bad) is None, bad
    assert one(spark, parsing.strict_double, "1.5e-3") == 0.0015
    assert one(spark, parsing.strict_double, "-.5") == -0.5
    for bad in ["oops", "N/A", "$12.50", "1,5", "NaN", "1d", " 1.0", "0x10"]:
        assert one(spark, parsing.strict_double, bad) is None, bad


def test_feed_lines_parse_and_flag(spark):
    # Made-up feed lines: one good, a header, a truncated line, an extra field, an empty line.
    lines = [
        (1, "f", GOOD),
        (2, "f", "medallion,hack_license,pickup_datetime,dropoff_datetime,trip_time_in_secs,trip_distance,"
                 "pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
                 "surcharge,mta_tax,tip_amount,tolls_amount,total_amount"),
        (3, "f", "A,B,2013-03-11 18:56:10,2013-03-11 19:00:01,231,8.14"),
        (4, "f", GOOD + ",extra"),
        (5, "f", ""),
        (6, "f", GOOD.replace(",231,", ",23.1,")),
    ]
    df = spark.createDataFrame(lines, "line_id long, source_file string, line string")
    parsed = {r.line_id: r for r in parse_trip_lines(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 6]
    assert parsed[1].total_amount == 31.22 and parsed[1].dropoff_datetime is not None
    assert parsed[2].medallion == "medallion" and parsed[2].trip_distance is None
    assert parsed[3].total_amount is None and parsed[4].total_amount == 31.22
    assert parsed[6].trip_time_in_secs is None
    flagged = {r.line_id: (r.field_count, r.bad_fields) for r in malformed_trip_lines(df).collect()}
    assert flagged[3] == (6, [])
    assert flagged[4] == (18, [])
    assert flagged[6] == (17, ["trip_time_in_secs"])
    assert len(flagged[2][1]) == 14
    assert 1 not in flagged and 5 not in flagged


def test_report_lines_split_and_quarantine(spark):
    full = "2013-03-11 21:04:18.0|2013-03-11 21:34:18|" + "|".join(["a b"] * 4 + ["NULL"] * 16) + "|325"
    short = "2013-03-11 21:04:18|2013-03-11 21:34:18|a|b|NULL,NULL,NULL|7"
    df = spark.createDataFrame([(1, full), (2, short), (3, ""), (4, full + "|")], "line_id long, line string")
    rows, quarantine = parse_report_lines(df)
    got = rows.collect()
    assert [r.line_id for r in got] == [1]
    assert got[0].delay_in_sec == 325 and got[0].start_cell_id_3 is None and got[0].pickup_datetime is not None
    assert sorted(r.line_id for r in quarantine.collect()) == [2, 3, 4]


def test_line_ends_and_utc_offsets(spark):
    from cabflow.functions import clock, parsing

    row = spark.createDataFrame([("9.5\r", "7\n")], "a string, b string").select(parsing.strict_double(F.col("a")), parsing.strict_int(F.col("b"))).first()
    assert tuple(row) == (None, None)
    assert clock.parse_instant("2013-03-12T19:00:00+02:00").hour == 17
    assert clock.parse_instant("2013-03-12 19:00:00Z").hour == 19
