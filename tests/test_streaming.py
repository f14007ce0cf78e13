import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from cabflow.plans import flagship
from cabflow.schema import TRIP_SCHEMA
from cabflow.sources import tables
from cabflow.streaming.jobs import run_clean_trip_stream, run_sliding_top_routes
from cabflow.streaming.sources import trip_line_stream, trip_table_stream


def test_closed_windows_equal_batch_and_restart_adds_nothing(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    trips = tables.taxi_trips(spark, sf0001)
    trips.write.parquet(os.path.join(landing, "part1"))
    stream = trip_table_stream(spark, os.path.join(landing, "part1"))
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    streamed = run_sliding_top_routes(spark, stream, sink, checkpoint)
    first = sorted(streamed.collect())
    latest = trips.agg(F.max(F.when(F.col("trip_distance") > 0, F.col("dropoff_datetime")))).first()[0]
    batch = flagship.top_routes_every_window(trips)
    emitted = {r.window_start for r in first}
    assert emitted
    assert sorted(batch.where(F.col("window_start").isin(list(emitted))).collect()) == first
    # Every emitted window is closed; none is emitted twice.
    assert len({(r.window_start, r.rank) for r in first}) == len(first)
    assert all(r.window_end <= latest for r in first)
    # A restart from the same checkpoint with no new files emits nothing new.
    again = run_sliding_top_routes(spark, trip_table_stream(spark, os.path.join(landing, "part1")), sink, checkpoint)
    assert sorted(again.collect()) == first


def test_late_file_never_changes_emitted_windows(spark, sf0001, scratch):
    trips = tables.taxi_trips(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    trips.write.parquet(landing)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    first = sorted(run_sliding_top_routes(spark, trip_table_stream(spark, landing), sink, checkpoint).collect())
    # A file of old trips arrives after the windows closed.
    old = trips.withColumn("pickup_datetime", F.col("pickup_datetime") - F.expr("INTERVAL 1 DAY")).withColumn(
        "dropoff_datetime", F.col("dropoff_datetime") - F.expr("INTERVAL 1 DAY")
    )
    old.write.mode("append").parquet(landing)
    after = sorted(run_sliding_top_routes(spark, trip_table_stream(spark, landing), sink, checkpoint).collect())
    assert after == first


def test_clean_line_stream_equals_batch(spark, sf0001, scratch):
    lines = os.path.join(scratch, "lines")
    shutil.copy(os.path.join(sf0001, "trip_lines.parquet"), os.path.join(scratch, "x.parquet"))
    os.makedirs(lines)
    shutil.copy(os.path.join(scratch, "x.parquet"), os.path.join(lines, "a.parquet"))
    out = run_clean_trip_stream(
        spark, trip_line_stream(spark, lines), os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    )
    from cabflow.operators.cleaning import clean_grid_trips
    from cabflow.sources.trips import parse_trip_lines

    batch = clean_grid_trips(parse_trip_lines(tables.trip_lines(spark, sf0001))).drop("source_file")
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0
    again = run_clean_trip_stream(
        spark, trip_line_stream(spark, lines), os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    )
    assert again.count() == batch.count()
    assert TRIP_SCHEMA.fieldNames()[0] in out.columns


def test_trip_behind_an_earlier_files_watermark_counts_only_in_open_windows(spark, scratch):
    from cabflow.streaming.sources import trip_csv_stream

    # Made-up feed files, arriving in this order.
    files = {
        "a.csv": [
            "m,h,2013-01-01 12:05:00,2013-01-01 12:25:00,1200,2.0,-73.9855,40.758,-73.7781,40.6413,CSH,9,0,0,0,0,9",
            "m,h,2013-01-01 12:35:00,2013-01-01 12:40:00,300,1.0,-73.99,40.75,-73.95,40.8,CSH,9,0,0,0,0,9",
        ],
        "b.csv": ["m,h,2013-01-01 12:10:00,2013-01-01 12:20:00,600,1.0,-73.97,40.76,-73.96,40.77,CSH,9,0,0,0,0,9"],
        "c.csv": ["m,h,2013-01-01 13:25:00,2013-01-01 13:30:00,300,1.0,-73.98,40.74,-73.94,40.79,CSH,9,0,0,0,0,9"],
    }
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for n, (name, lines) in enumerate(files.items()):
        path = os.path.join(landing, name)
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (1_000_000 + n, 1_000_000 + n))
    rows = run_sliding_top_routes(
        spark, trip_csv_stream(spark, landing), os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    ).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault(r.window_start.strftime("%H:%M"), set()).add(r.startcell)
    late = "40.76 -73.97"
    # After file a the watermark is 12:39: windows ending by then never take the late trip.
    assert by_window["11:55"] == {"40.758 -73.9855"}
    assert by_window["12:05"] == {"40.758 -73.9855"}
    assert by_window["12:10"] == {"40.75 -73.99", late}
    assert "11:50" not in by_window
    # Only windows ending by the final watermark (13:29) are emitted.
    assert max(by_window) == "12:35"


def test_many_files_per_trigger_equal_one_file_per_trigger(spark, sf0001, scratch):
    from cabflow.streaming.arrivals import arrived_trips
    from cabflow.streaming.sources import trip_csv_stream

    lines = tables.trip_lines(spark, sf0001)
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    rows = {}
    for r in lines.orderBy("line_id").collect():
        rows.setdefault(names.index(r.source_file) // 40, []).append(r.line)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def arrive(numbers):
        for n in numbers:
            path = os.path.join(landing, f"{n:04d}.csv")
            with open(path, "w") as out:
                out.write("\n".join(rows[n]) + "\n")
            os.utime(path, (1_000_000 + n, 1_000_000 + n))

    def many():
        files = trip_csv_stream(spark, landing, max_files_per_trigger=3, with_file=True)
        trips = arrived_trips(spark, files, f"{scratch}/stage", f"{scratch}/ck1")
        return sorted(run_sliding_top_routes(spark, trips, f"{scratch}/many", f"{scratch}/ck2").collect())

    # The oldest trips arrive last, after a restart, when their windows are closed.
    order = sorted(rows)
    rows = {n: rows[(n + 1) % len(order)] for n in order}
    arrive(order[:-2])
    first = many()
    arrive(order[-2:])
    both = many()
    single = run_sliding_top_routes(spark, trip_csv_stream(spark, landing), f"{scratch}/one", f"{scratch}/ck3")
    assert first and set(first) <= set(both)
    assert both == sorted(single.collect())


def test_tables_in_one_file_or_many_stream_the_same_rows(spark, sf0001, scratch):
    from cabflow.plans import warehouse

    for name in ("taxi_trips", "trip_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (warehouse.sliding_cell_route_counts, warehouse.stream_clean_trips):
        one, many = query(spark, sf0001), query(spark, scratch)
        assert one.count() > 0 and sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_live_report_before_the_first_clean_trip(spark, scratch):
    from cabflow.schema import TRIP_SCHEMA
    from cabflow.sources.reports import read_report
    from cabflow.streaming.jobs import live_report_writer

    live_report_writer(spark, f"{scratch}/trips", f"{scratch}/report", clock="2013-03-12 19:00:00")(spark.createDataFrame([], TRIP_SCHEMA), 0)
    (row,) = read_report(spark, f"{scratch}/report").collect()
    assert row[2] is None


def test_live_report_follows_its_window_over_batches_restarts_and_hours(spark, sf0001, scratch):
    from cabflow.operators.cleaning import clean_grid_trips
    from cabflow.sources.reports import read_report
    from cabflow.streaming.jobs import live_report_writer

    trips = tables.taxi_trips(spark, sf0001)
    hours = clean_grid_trips(trips).groupBy(F.date_format("pickup_datetime", "yyyy-MM-dd HH:00:00").alias("hour")).count()
    busiest = dt.datetime.fromisoformat(hours.orderBy(F.desc("count"), "hour").first()["hour"])
    clocks = [str(busiest + dt.timedelta(minutes=m)) for m in (58, 59, 70)]  # the last window spans two hours
    parts = [trips.where(F.pmod(F.xxhash64("medallion", "pickup_datetime"), F.lit(3)) == part) for part in range(3)]
    started = "2013-01-01 00:00:00"
    arrived = trips.limit(0)
    for batch_id, (clock, part) in enumerate(zip(clocks, parts, strict=True)):
        arrived = arrived.unionAll(part)
        for _ in range(2):  # a restarted stream may repeat its last batch
            live_report_writer(spark, f"{scratch}/trips", f"{scratch}/report", minutes=60, clock=clock, started_at=started)(part, batch_id)
            expected = flagship.routes_report_of(arrived, started, clock, live_flag="Y", minutes=60, as_of=clock).first()
            got = read_report(spark, f"{scratch}/report").first()
            assert expected[2] is not None and list(map(str, got)) == list(map(str, expected))
    stored = spark.read.parquet(f"{scratch}/trips")
    assert 0 < stored.count() < clean_grid_trips(trips).count()
    assert stored.where(F.col("dropoff_datetime") < F.lit(clocks[0]).cast("timestamp") - F.expr("interval 60 minutes")).count() == 0
