from cabflow.plans import flagship
from cabflow.sources import tables


def formatted(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_window_bounds_and_columns_reach_the_scan(spark, sf001, capsys):
    text = formatted(flagship.top_routes(tables.taxi_trips(spark, sf001)), capsys)
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(pickup_datetime" in pushed
    assert "LessThanOrEqual(dropoff_datetime" in pushed
    assert "GreaterThan(trip_distance,0.0)" in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "medallion" not in schema and "fare_amount" not in schema


def test_flagship_is_top_k_without_python(spark, sf001, capsys):
    text = formatted(flagship.top_routes(tables.taxi_trips(spark, sf001)), capsys)
    assert "TakeOrderedAndProject" in text
    assert "Python" not in text


def test_every_window_ranking_limits_before_shuffle(spark, sf001, capsys):
    text = formatted(flagship.top_routes_every_window(tables.taxi_trips(spark, sf001)), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text
