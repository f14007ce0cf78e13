"""Properties over generated trips: idempotent cleaning, conserved counts, order independence."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.operators.routes import cell_route_counts, route_counts
from cabflow.plans import flagship
from cabflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabflow.sources.trips import parse_trip_lines, read_trip_feed

T0 = dt.datetime(2013, 1, 1, 12, 0)
# A handful of points so that routes repeat; 0.0 and NaN exercise the cleaning rules.
LATS = [40.75, 40.7505, 40.76, 0.0, 41.6, float("nan")]
LONS = [-73.99, -73.985, -73.97, 0.0, -72.9]

trip_rows = st.lists(
    st.tuples(
        st.integers(0, 40),
        st.integers(-5, 40),
        st.sampled_from([1.0, 0.0, -1.0, float("nan")]),
        st.sampled_from(LONS),
        st.sampled_from(LATS),
        st.sampled_from(LONS),
        st.sampled_from(LATS),
        st.sampled_from([5.0, 0.0]),
    ),
    max_size=40,
)


def frame(spark, rows):
    data = []
    for start, length, dist, plon, plat, dlon, dlat, total in rows:
        p = T0 + dt.timedelta(minutes=start)
        row = dict(
            medallion="m", hack_license="h", pickup_datetime=p, dropoff_datetime=p + dt.timedelta(minutes=length),
            trip_time_in_secs=length * 60, trip_distance=dist, pickup_longitude=plon, pickup_latitude=plat,
            dropoff_longitude=dlon, dropoff_latitude=dlat, payment_type="CSH", fare_amount=5.0, surcharge=0.0,
            mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0, total_amount=total,
        )
        data.append(tuple(row[c] for c in TRIP_COLUMNS))
    return spark.createDataFrame(data, TRIP_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trip_rows)
def test_cleaning_and_counting_laws(spark, rows):
    trips = frame(spark, rows)
    clean = cleaning.clean_grid_trips(trips)
    assert cleaning.clean_grid_trips(clean).count() == clean.count()
    rejected = cleaning.rejected_trips(trips)
    assert rejected.count() + clean.count() == len(rows)
    window = flagship.windowed_trips(trips).trips
    n = window.count()
    coords = route_counts(window)
    cells = cell_route_counts(window)
    assert (coords.agg(F.sum("count")).first()[0] or 0) == n
    assert (cells.agg(F.sum("count")).first()[0] or 0) == n
    assert cells.count() <= coords.count()
    ranked = flagship.top_routes(trips).collect()
    counts = [r["count"] for r in ranked]
    assert counts == sorted(counts, reverse=True)
    shuffled = flagship.top_routes(trips.repartition(3).orderBy(F.rand(7))).collect()
    assert shuffled == ranked


def test_csv_feed_and_line_table_parse_alike(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    path = os.path.join(scratch, "feed")
    lines.select("line").write.text(path)
    from_csv = read_trip_feed(spark, path)
    from_table = parse_trip_lines(lines).drop("line_id", "source_file")
    assert from_csv.count() == from_table.count()
    assert from_csv.exceptAll(from_table).count() == 0


labels = st.text(alphabet="0123456789.- abcXYZ,", min_size=1, max_size=12).filter(lambda s: s != "NULL")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    routes=st.lists(st.tuples(labels, labels), max_size=12),
    delay=st.integers(-10**6, 10**6),
    empty=st.booleans(),
)
def test_report_line_round_trip(spark, routes, delay, empty):
    from cabflow.operators.report import report_line, routes_report
    from cabflow.sources.reports import parse_report_lines

    ranking = spark.createDataFrame(
        [(i + 1, s, e, 1) for i, (s, e) in enumerate(routes[:10])],
        "rank int, startcell string, endcell string, count bigint",
    )
    start = F.lit(None).cast("timestamp") if empty else F.lit(dt.datetime(2013, 1, 1, 12, 0)).cast("timestamp")
    end = F.lit(None).cast("timestamp") if empty else F.lit(dt.datetime(2013, 1, 1, 12, 30)).cast("timestamp")
    report = routes_report(ranking, start, end, F.lit(delay))
    line = report_line(report).withColumn("line_id", F.lit(1).cast("long"))
    rows, quarantine = parse_report_lines(line)
    assert quarantine.count() == 0
    assert rows.drop("line_id").collect() == report.collect()
