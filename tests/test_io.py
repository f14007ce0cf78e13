import os

from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.operators.requests import report_requests_job, spread_request_reports
from cabflow.plans import flagship
from cabflow.plans.jobs import append_report_history, run_report_job
from cabflow.schema import TRIP_COLUMNS
from cabflow.sources import reports, tables, trips as trip_io
from tests.edge_trips import write_edge_csv


def test_export_round_trip_keeps_rows(spark, sf0001, scratch):
    trips = cleaning.clean_grid_trips(tables.taxi_trips(spark, sf0001))
    path = os.path.join(scratch, "export")
    trip_io.export_trips(trips, path)
    trip_io.export_trips(trips, path)  # overwrite, not append
    back = trip_io.read_exported_trips(spark, path)
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_single_file_ranking_export(spark, sf0001, scratch):
    ranking = flagship.top_routes(tables.taxi_trips(spark, sf0001))
    path = os.path.join(scratch, "ranking")
    reports.export_ranking(ranking, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = reports.read_ranking(spark, path)
    assert sorted(back.collect()) == sorted(ranking.collect())


def test_report_text_round_trip(spark, sf0001, scratch):
    report = flagship.routes_report_of(tables.taxi_trips(spark, sf0001), "2013-01-01 00:00:00", "2013-01-01 00:00:09")
    path = os.path.join(scratch, "text")
    reports.write_report_text(report, path)
    back = reports.read_report_text(spark, path)
    assert back.drop("line_id").collect() == report.collect()


def test_report_job_from_csv(spark, scratch):
    feed = write_edge_csv(os.path.join(scratch, "feed"))
    out = run_report_job(
        spark, feed, os.path.join(scratch, "audit"), os.path.join(scratch, "text"), os.path.join(scratch, "out"),
        started_at="2013-01-01 12:30:00.900", report_at="2013-01-01 12:30:02.100",
    )
    row = out.first()
    assert row.delay_in_sec == 2
    assert str(row.pickup_datetime) == "2013-01-01 12:00:00" and str(row.dropoff_datetime) == "2013-01-01 12:30:00"
    assert row.start_cell_id_1 == "40.758 -73.9855" and row.start_cell_id_6 is None
    audit = reports.read_run_audit(spark, os.path.join(scratch, "audit")).first()[0]
    assert audit == "2013-01-01 12:30:00.900"
    text = spark.read.text(os.path.join(scratch, "text")).collect()
    assert len(text) == 1 and len(text[0].value.split("|")) == 23 and "NULL" in text[0].value
    header = open(next(
        os.path.join(scratch, "out", f) for f in os.listdir(os.path.join(scratch, "out")) if f.endswith(".csv")
    )).readline()
    assert header.startswith("pickup_datetime,dropoff_datetime,start_cell_id_1")


def test_live_job_uses_flag_exactly(spark, scratch):
    feed = write_edge_csv(os.path.join(scratch, "feed"))

    def run(flag, name):
        return run_report_job(
            spark, feed, os.path.join(scratch, f"a{name}"), None, os.path.join(scratch, f"o{name}"),
            started_at="2013-01-01 12:30:00", report_at="2013-01-01 12:30:00", live_flag=flag,
            as_of="2013-01-01 12:25:00",
        ).first()

    assert str(run("Y", 1).dropoff_datetime) == "2013-01-01 12:25:00"
    assert str(run("y", 2).dropoff_datetime) == "2013-01-01 12:30:00"


def test_history_appends_and_keeps_earlier_rows(spark, sf0001, scratch):
    path = os.path.join(scratch, "history")
    requests = tables.report_requests(spark, sf0001)
    trips = tables.taxi_trips(spark, sf0001)
    first = append_report_history(spark, requests.limit(2), trips, path).collect()
    both = append_report_history(spark, requests, trips, path)
    eligible = requests.where(F.coalesce("top_k", F.lit(10)) == 10).count()
    assert both.count() == len(first) + eligible
    assert set(first) <= set(both.collect())


def test_requests_agree_with_single_reports(spark, sf0001):
    requests = tables.report_requests(spark, sf0001)
    trips = tables.taxi_trips(spark, sf0001)
    answers = {r.request_id: r for r in report_requests_job(requests, trips).collect()}
    for req in requests.collect():
        live = req.live_flag == "Y"
        key = "cell" if req.route_key == "cell" else "coords"
        expected = flagship.top_routes(
            trips, live_flag="Y" if live else "N", key=key, k=req.top_k or 10,
            minutes=req.window_minutes or 30, as_of=req.requested_at if live else None,
        ).collect()
        got = answers[req.request_id].routes
        assert [(r.startcell, r.endcell, r["count"]) for r in got] == [
            (r.startcell, r.endcell, r["count"]) for r in expected
        ]
    assert spread_request_reports(report_requests_job(requests, trips)).count() == requests.count()


def test_inferred_read_guesses_types_and_names_columns_by_position(spark, scratch):
    # Made-up lines: the second has text where the first has a number, and the third ends early.
    lines = [
        "07290D,E7750A,2013-01-01 00:00:00,2013-01-01 00:02:00,120,0.44,-73.956528,40.716976,-73.962440,40.715008,CSH,3,0.50,0.50,0.00,0.00,4.50",
        "22D70B,3FF2C4,2013-01-01 00:02:00,2013-01-01 00:02:00,0,1,-74,40.5,-73.5,40.25,CRD,27.00,0.00,oops,0.00,0.00,27.50",
        "0EC22A,778C92,2013-01-01 00:01:00",
    ]
    os.makedirs(f"{scratch}/guessed")
    with open(f"{scratch}/guessed/trips.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    found = trip_io.read_trips_inferred(spark, f"{scratch}/guessed")
    types = dict(found.dtypes)
    assert found.columns == TRIP_COLUMNS and len(types) == 17
    assert {types[c] for c in TRIP_COLUMNS[:2]} == {"string"} and {types[c] for c in TRIP_COLUMNS[2:4]} == {"timestamp"}
    assert types[TRIP_COLUMNS[4]] == "int" and {types[c] for c in TRIP_COLUMNS[5:10]} == {"double"}
    assert types[TRIP_COLUMNS[13]] == "string" and types[TRIP_COLUMNS[16]] == "double"
    rows = {r[0]: r for r in found.collect()}
    assert rows["07290D"][4:10] == (120, 0.44, -73.956528, 40.716976, -73.96244, 40.715008)
    assert rows["22D70B"][11:] == (27.0, 0.0, "oops", 0.0, 0.0, 27.5)
    assert str(rows["0EC22A"][2]) == "2013-01-01 00:01:00" and set(rows["0EC22A"][3:]) == {None}
