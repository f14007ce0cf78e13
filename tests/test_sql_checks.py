"""Each table query against its DuckDB SQL statement, on the sf0.01 and odd tables."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from cabflow.plans import warehouse
from cabflow.plans.warehouse_sql import oracle_queries

TABLES = ["taxi_trips", "trip_lines", "grid_cells", "report_requests", "report_lines"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, folder, duck, name):
    df = getattr(warehouse, name)(spark, folder)
    got = collections.Counter(tuple(norm(x) for x in r) for r in df.collect())
    res = duck.execute(oracle_queries()[name])
    assert df.columns == [d[0] for d in res.description]
    expected = collections.Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    assert got == expected
