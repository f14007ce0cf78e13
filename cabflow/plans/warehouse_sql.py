"""DuckDB SQL stating what the table queries of :mod:`cabflow.plans.warehouse` return.

Each constant is a self-contained query over the tables registered as views
under their own names.  They serve as an independent check of the Spark
plans: tests run both and compare.  Grid bounds enter as exact double
literals (``e0`` suffix, so DuckDB does not read them as decimals) and
timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from cabflow.config import DEFAULT_GRID, SLIDE_MINUTES, TOP_K, WINDOW_MINUTES
from cabflow.plans.warehouse import JOB_STARTED_AT, LIVE_AS_OF, REPORT_AT
from cabflow.schema import REPORT_SLOTS, TRIP_COLUMNS


def _d(x: float) -> str:
    return f"{x!r}e0" if "e" not in repr(x) else repr(x)


_G = DEFAULT_GRID
_COLS = ", ".join(TRIP_COLUMNS)
_UTC_COLS = ", ".join(
    f"timezone('UTC', {c}) AS {c}" if c.endswith("_datetime") else c for c in TRIP_COLUMNS
)

_CLEAN = """
  pickup_datetime <> dropoff_datetime AND trip_distance > 0 AND total_amount > 0
  AND pickup_longitude <> dropoff_longitude AND pickup_latitude <> dropoff_latitude
  AND pickup_longitude <> 0 AND pickup_latitude <> 0
  AND dropoff_longitude <> 0 AND dropoff_latitude <> 0"""

_GRID = f"""
  pickup_latitude BETWEEN {_d(_G.south)} AND {_d(_G.north)}
  AND dropoff_latitude BETWEEN {_d(_G.south)} AND {_d(_G.north)}
  AND pickup_longitude BETWEEN {_d(_G.west)} AND {_d(_G.east)}
  AND dropoff_longitude BETWEEN {_d(_G.west)} AND {_d(_G.east)}"""


def _east(lon: str) -> str:
    return f"CAST(least(floor(({lon} - {_d(_G.west)}) / {_d(_G.lon_step)}) + 1, {_G.size}) AS BIGINT)"


def _south(lat: str) -> str:
    return f"CAST(least(floor(({_d(_G.north)} - {lat}) / {_d(_G.lat_step)}) + 1, {_G.size}) AS BIGINT)"


_STARTCELL = f"CAST({_east('pickup_longitude')} AS VARCHAR) || '.' || CAST({_south('pickup_latitude')} AS VARCHAR)"
_ENDCELL = f"CAST({_east('dropoff_longitude')} AS VARCHAR) || '.' || CAST({_south('dropoff_latitude')} AS VARCHAR)"
_STARTLABEL = "CAST(pickup_latitude AS VARCHAR) || ' ' || CAST(pickup_longitude AS VARCHAR)"
_ENDLABEL = "CAST(dropoff_latitude AS VARCHAR) || ' ' || CAST(dropoff_longitude AS VARCHAR)"
_COORDS = "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"


def base_sql(source: str = "taxi_trips", prefix: str = "") -> str:
    """Clean in-grid trips of ``source``, the replay window and the trips inside it."""
    return f"""
WITH {prefix}grid AS (SELECT {_COLS} FROM {source} WHERE {_CLEAN} AND {_GRID}),
bounds AS (
  SELECT max(dropoff_datetime) - INTERVAL {WINDOW_MINUTES} MINUTE AS ws, max(dropoff_datetime) AS we FROM grid
),
win AS (
  SELECT g.* FROM grid g, bounds b
  WHERE g.pickup_datetime BETWEEN b.ws AND b.we AND g.dropoff_datetime BETWEEN b.ws AND b.we
)"""


_BASE = base_sql()

CLEAN_TRIPS_SQL = f"SELECT {_UTC_COLS} FROM taxi_trips WHERE {_CLEAN}"

CLEAN_GRID_TRIPS_SQL = f"SELECT {_UTC_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}"

REPLAY_WINDOW_SQL = _BASE + """
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', we) AS window_end FROM bounds"""

REPLAY_WINDOW_TRIPS_SQL = _BASE + f"\nSELECT {_UTC_COLS} FROM win"

ASSIGN_CELLS_SQL = (
    f"SELECT {_UTC_COLS}, {_STARTCELL} AS startcell, {_ENDCELL} AS endcell "
    f"FROM taxi_trips WHERE {_CLEAN} AND {_GRID}"
)

CELLS_FROM_GRID_MAP_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}),
holds AS (SELECT * FROM grid_cells)
SELECT {", ".join(f"g.{c}" if not c.endswith("_datetime") else f"timezone('UTC', g.{c}) AS {c}" for c in TRIP_COLUMNS)},
       s.cell_id AS startcell, e.cell_id AS endcell
FROM grid g
JOIN holds s ON g.pickup_longitude >= s.west
  AND (g.pickup_longitude < s.east OR (s.cell_east = {_G.size} AND g.pickup_longitude <= s.east))
  AND g.pickup_latitude <= s.north
  AND (g.pickup_latitude > s.south OR (s.cell_south = {_G.size} AND g.pickup_latitude >= s.south))
JOIN holds e ON g.dropoff_longitude >= e.west
  AND (g.dropoff_longitude < e.east OR (e.cell_east = {_G.size} AND g.dropoff_longitude <= e.east))
  AND g.dropoff_latitude <= e.north
  AND (g.dropoff_latitude > e.south OR (e.cell_south = {_G.size} AND g.dropoff_latitude >= e.south))"""

ROUTE_COUNTS_SQL = _BASE + f"""
SELECT {_COORDS}, {_STARTLABEL} AS startcell, {_ENDLABEL} AS endcell, count(*) AS count
FROM win GROUP BY {_COORDS}"""

CELL_ROUTE_COUNTS_SQL = _BASE + f"""
SELECT startcell, endcell, count(*) AS count
FROM (SELECT {_STARTCELL} AS startcell, {_ENDCELL} AS endcell FROM win) GROUP BY startcell, endcell"""


def ranked_sql(source: str, key: str, k: int = TOP_K, group: str = "") -> str:
    """Rank counted routes of ``source`` (coords or cell), keeping k per group."""
    partition = f"PARTITION BY {group} " if group else ""
    gcols = f"{group}, " if group else ""
    if key == "coords":
        counts = (
            f"SELECT {gcols}{_COORDS}, count(*) AS count FROM {source} GROUP BY {gcols}{_COORDS}"
        )
        order = f"count DESC, {_COORDS}"
        labels = f"{_STARTLABEL} AS startcell, {_ENDLABEL} AS endcell"
    else:
        counts = (
            f"SELECT {gcols}startcell, endcell, count(*) AS count FROM "
            f"(SELECT *, {_STARTCELL} AS startcell, {_ENDCELL} AS endcell FROM {source}) "
            f"GROUP BY {gcols}startcell, endcell"
        )
        order = "count DESC, startcell, endcell"
        labels = "startcell, endcell"
    return (
        f"SELECT {gcols}CAST(row_number() OVER ({partition}ORDER BY {order}) AS INTEGER) AS rank, "
        f"{labels}, count FROM ({counts}) QUALIFY rank <= {k}"
    )


TOP_ROUTES_SQL = _BASE + f"\nSELECT rank, startcell, endcell, count FROM ({ranked_sql('win', 'coords')}) ORDER BY rank"

TOP_CELL_ROUTES_SQL = _BASE + f"\nSELECT rank, startcell, endcell, count FROM ({ranked_sql('win', 'cell')}) ORDER BY rank"

LIVE_TOP_ROUTES_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}),
live AS (
  SELECT * FROM grid
  WHERE pickup_datetime BETWEEN TIMESTAMPTZ '{LIVE_AS_OF}+00' - INTERVAL {WINDOW_MINUTES} MINUTE AND TIMESTAMPTZ '{LIVE_AS_OF}+00'
    AND dropoff_datetime BETWEEN TIMESTAMPTZ '{LIVE_AS_OF}+00' - INTERVAL {WINDOW_MINUTES} MINUTE AND TIMESTAMPTZ '{LIVE_AS_OF}+00'
)
SELECT rank, startcell, endcell, count FROM ({ranked_sql('live', 'coords')}) ORDER BY rank"""

TOP_ROUTES_ALL_TIME_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID})
SELECT rank, startcell, endcell, count FROM ({ranked_sql('grid', 'coords')}) ORDER BY rank"""

TOP_CELL_ROUTES_ALL_TIME_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID})
SELECT rank, startcell, endcell, count FROM ({ranked_sql('grid', 'cell')}) ORDER BY rank"""

ALL_TIME_ROUTE_COUNTS_SQL = f"""
SELECT {_COORDS}, {_STARTLABEL} AS startcell, {_ENDLABEL} AS endcell, count(*) AS count
FROM taxi_trips WHERE {_CLEAN} AND {_GRID} GROUP BY {_COORDS}"""

RANKING_SLOTS_SQL = _BASE + f"""
SELECT count(*) AS found, {REPORT_SLOTS} - count(*) AS missing FROM ({ranked_sql('win', 'coords')})"""

_DELAY = (
    f"CAST(floor(epoch(TIMESTAMP '{REPORT_AT}')) - floor(epoch(TIMESTAMP '{JOB_STARTED_AT}')) AS BIGINT)"
)
_SPREAD = ",\n  ".join(
    f"max(CASE WHEN r.rank = {i} THEN r.startcell END) AS start_cell_id_{i}, "
    f"max(CASE WHEN r.rank = {i} THEN r.endcell END) AS end_cell_id_{i}"
    for i in range(1, REPORT_SLOTS + 1)
)


def report_sql(key: str, base: str = _BASE) -> str:
    """The one-row 23-column report over the window of ``base``."""
    return base + f""",
ranked AS ({ranked_sql('win', key, REPORT_SLOTS)})
SELECT timezone('UTC', b.ws) AS pickup_datetime, timezone('UTC', b.we) AS dropoff_datetime,
  {_SPREAD},
  {_DELAY} AS delay_in_sec
FROM bounds b LEFT JOIN ranked r ON true
GROUP BY b.ws, b.we"""


ROUTES_REPORT_SQL = report_sql("coords")
CELL_ROUTES_REPORT_SQL = report_sql("cell")

CLEANING_FUNNEL_SQL = _BASE + f"""
SELECT (SELECT count(*) FROM taxi_trips) AS raw_rows,
       (SELECT count(*) FROM taxi_trips WHERE {_CLEAN}) AS clean_rows,
       (SELECT count(*) FROM grid) AS grid_rows,
       (SELECT count(*) FROM win) AS window_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_COORDS} FROM win)) AS coord_routes,
       (SELECT count(*) FROM (SELECT DISTINCT {_STARTCELL} AS s, {_ENDCELL} AS e FROM win)) AS cell_routes,
       (SELECT timezone('UTC', ws) FROM bounds) AS window_start,
       (SELECT timezone('UTC', we) FROM bounds) AS window_end"""

_RULES = [
    ("nonzero_duration", "pickup_datetime <> dropoff_datetime"),
    ("positive_distance", "trip_distance > 0"),
    ("positive_total", "total_amount > 0"),
    ("moved_longitude", "pickup_longitude <> dropoff_longitude"),
    ("moved_latitude", "pickup_latitude <> dropoff_latitude"),
    (
        "nonzero_coordinates",
        "pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0",
    ),
    ("within_grid", _GRID),
]

RULE_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT coalesce(({rule}), false)) AS failed_rows FROM taxi_trips"
    for name, rule in _RULES
)

REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {_UTC_COLS},
    CASE
      WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR trip_distance IS NULL OR total_amount IS NULL
        OR pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
        THEN 'missing_value'
      WHEN NOT (pickup_datetime <> dropoff_datetime) THEN 'same_time'
      WHEN NOT (trip_distance > 0) THEN 'bad_distance'
      WHEN NOT (total_amount > 0) THEN 'bad_total'
      WHEN NOT (pickup_longitude <> dropoff_longitude) THEN 'same_longitude'
      WHEN NOT (pickup_latitude <> dropoff_latitude) THEN 'same_latitude'
      WHEN NOT (pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0)
        THEN 'zero_coordinate'
      WHEN NOT ({_GRID}) THEN 'outside_grid'
    END AS reason
  FROM taxi_trips
) WHERE reason IS NOT NULL"""

_START_TEXT = r"regexp_full_match(job_start_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')"

REPORT_DELAY_SQL = f"""
SELECT request_id, started AS job_started_at,
       CAST(floor(epoch(timezone('UTC', requested_at))) - floor(epoch(started)) AS BIGINT) AS delay_in_sec
FROM (
  SELECT request_id, requested_at,
         CASE WHEN {_START_TEXT} THEN TRY_CAST(job_start_text AS TIMESTAMP) END AS started
  FROM report_requests
)"""

# Sliding windows [s, s + length] on the slide grid holding both times of a trip.
_SLIDE = SLIDE_MINUTES * 60
_LEN = WINDOW_MINUTES * 60
_WINDOWED = f"""
framed AS (
  SELECT g.*, to_timestamp(s) AS window_start, to_timestamp(s + {_LEN}) AS window_end
  FROM grid g, LATERAL (
    SELECT unnest(range(
      CAST(ceil((epoch(greatest(pickup_datetime, dropoff_datetime)) - {_LEN}) / {_SLIDE}) * {_SLIDE} AS BIGINT),
      CAST(floor(epoch(least(pickup_datetime, dropoff_datetime)) / {_SLIDE}) * {_SLIDE} AS BIGINT) + 1,
      {_SLIDE})) AS s
  )
)"""


def _every_window(key: str, closed_only: bool = False) -> str:
    closed = ""
    if closed_only:
        closed = (
            "WHERE window_end <= (SELECT max(dropoff_datetime) FROM grid) - INTERVAL 1 MINUTE"
        )
    return f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}),
{_WINDOWED},
emitted AS (SELECT * FROM framed {closed})
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       rank, startcell, endcell, count
FROM ({ranked_sql('emitted', key, TOP_K, 'window_start, window_end')})"""


TOP_ROUTES_EVERY_WINDOW_SQL = _every_window("coords")
TOP_CELL_ROUTES_EVERY_WINDOW_SQL = _every_window("cell")
SLIDING_TOP_ROUTES_SQL = _every_window("coords", closed_only=True)
SLIDING_TOP_CELL_ROUTES_SQL = _every_window("cell", closed_only=True)

SLIDING_ROUTE_COUNTS_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}),
{_WINDOWED}
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       {_COORDS}, count(*) AS count
FROM framed
WHERE window_end <= (SELECT max(dropoff_datetime) FROM grid) - INTERVAL 1 MINUTE
GROUP BY ALL"""


_TS = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)"
_INT = r"-?\d+"
_DEC = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TYPES = {
    "pickup_datetime": "ts", "dropoff_datetime": "ts", "trip_time_in_secs": "int",
    "medallion": "str", "hack_license": "str", "payment_type": "str",
}


def _typed(name: str, field: str) -> str:
    kind = _TYPES.get(name, "dbl")
    if kind == "str":
        return f"nullif({field}, '')"
    if kind == "ts":
        return (
            f"CASE WHEN regexp_full_match({field}, '{_TS}') "
            f"THEN TRY_CAST(replace(replace({field}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
        )
    if kind == "int":
        return f"CASE WHEN regexp_full_match({field}, '{_INT}') THEN TRY_CAST({field} AS INTEGER) END"
    return f"CASE WHEN regexp_full_match({field}, '{_DEC}') THEN TRY_CAST({field} AS DOUBLE) END"


# Feed lines split at every comma and typed strictly; one row per non-empty line.
PARSED_LINES_SQL = (
    "SELECT line_id, source_file, "
    + ", ".join(f"{_typed(c, f'f[{i + 1}]')} AS {c}" for i, c in enumerate(TRIP_COLUMNS))
    + " FROM (SELECT line_id, source_file, string_split(line, ',') AS f FROM trip_lines WHERE line <> '')"
)

INGEST_TRIP_FILES_SQL = PARSED_LINES_SQL

STREAM_CLEAN_TRIPS_SQL = (
    f"SELECT line_id, {_COLS} FROM ({PARSED_LINES_SQL}) WHERE {_CLEAN} AND {_GRID}"
)

_BAD = ", ".join(
    f"CASE WHEN f[{i + 1}] IS NOT NULL AND f[{i + 1}] <> '' AND ({_typed(c, f'f[{i + 1}]')}) IS NULL "
    f"THEN '{c}' END"
    for i, c in enumerate(TRIP_COLUMNS)
    if _TYPES.get(c, "dbl") != "str"
)

MALFORMED_TRIP_LINES_SQL = f"""
SELECT line_id, source_file, field_count, bad_fields FROM (
  SELECT line_id, source_file, CAST(len(f) AS INTEGER) AS field_count,
         list_filter([{_BAD}], lambda x: x IS NOT NULL) AS bad_fields
  FROM (SELECT line_id, source_file, string_split(line, ',') AS f FROM trip_lines WHERE line <> '')
) WHERE field_count <> {len(TRIP_COLUMNS)} OR len(bad_fields) > 0"""

LATE_TRIPS_SQL = f"""
WITH grid AS (SELECT line_id, source_file, dropoff_datetime FROM ({PARSED_LINES_SQL}) WHERE {_CLEAN} AND {_GRID}),
per_file AS (SELECT source_file, max(dropoff_datetime) AS file_max FROM grid GROUP BY source_file),
earlier AS (
  SELECT source_file,
         max(file_max) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM per_file
)
SELECT g.line_id, g.source_file, g.dropoff_datetime,
       CAST(floor(epoch(e.m)) - floor(epoch(g.dropoff_datetime)) AS BIGINT) AS lateness_sec
FROM grid g JOIN earlier e USING (source_file)
WHERE g.dropoff_datetime < e.m - INTERVAL 1 MINUTE"""

_RT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"


def _report_field(i: int) -> str:
    return f"CASE WHEN f[{i}] IN ('NULL', '') THEN NULL ELSE f[{i}] END"


READ_REPORT_LINES_SQL = f"""
SELECT line_id,
  CASE WHEN regexp_full_match({_report_field(1)}, '{_RT}') THEN TRY_CAST(f[1] AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN regexp_full_match({_report_field(2)}, '{_RT}') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS dropoff_datetime,
  {", ".join(f"{_report_field(2 * i + 1)} AS start_cell_id_{i}, {_report_field(2 * i + 2)} AS end_cell_id_{i}" for i in range(1, REPORT_SLOTS + 1))},
  CASE WHEN regexp_full_match({_report_field(23)}, '{_INT}') THEN TRY_CAST(f[23] AS BIGINT) END AS delay_in_sec
FROM (SELECT line_id, line, string_split(line, '|') AS f FROM report_lines)
WHERE line <> '' AND len(f) = 23"""

_LINE_FIELDS = ", ".join(
    ["coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), 'NULL')",
     "coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), 'NULL')"]
    + [f"coalesce({c}, 'NULL')" for i in range(1, REPORT_SLOTS + 1) for c in (f"start_cell_id_{i}", f"end_cell_id_{i}")]
    + ["coalesce(CAST(delay_in_sec AS VARCHAR), 'NULL')"]
)

WRITE_REPORT_TEXT_SQL = f"SELECT concat_ws('|', {_LINE_FIELDS}) AS line FROM ({ROUTES_REPORT_SQL})"


def _request_ranks(key: str) -> str:
    if key == "coords":
        return f"""
  SELECT request_id, k, {_STARTLABEL} AS startcell, {_ENDLABEL} AS endcell, count,
         row_number() OVER (PARTITION BY request_id ORDER BY count DESC, {_COORDS}) AS rn
  FROM (SELECT request_id, k, {_COORDS}, count(*) AS count FROM hits WHERE NOT cell
        GROUP BY request_id, k, {_COORDS})"""
    return f"""
  SELECT request_id, k, startcell, endcell, count,
         row_number() OVER (PARTITION BY request_id ORDER BY count DESC, startcell, endcell) AS rn
  FROM (SELECT request_id, k, {_STARTCELL} AS startcell, {_ENDCELL} AS endcell, count(*) AS count
        FROM hits WHERE cell GROUP BY ALL)"""


REPORT_REQUESTS_JOB_SQL = f"""
WITH grid AS (SELECT {_COLS} FROM taxi_trips WHERE {_CLEAN} AND {_GRID}),
rq AS (
  SELECT request_id, requested_at,
         coalesce(live_flag = 'Y', false) AS live, coalesce(route_key = 'cell', false) AS cell,
         coalesce(window_minutes, {WINDOW_MINUTES}) AS m, coalesce(top_k, {TOP_K}) AS k,
         CAST(floor(epoch(timezone('UTC', requested_at))) - floor(epoch(
           CASE WHEN {_START_TEXT} THEN TRY_CAST(job_start_text AS TIMESTAMP) END)) AS BIGINT) AS delay_in_sec
  FROM report_requests
),
ends AS (SELECT *, CASE WHEN live THEN requested_at ELSE (SELECT max(dropoff_datetime) FROM grid) END AS we FROM rq),
wins AS (SELECT *, we - to_minutes(CAST(m AS BIGINT)) AS ws FROM ends),
hits AS (
  SELECT w.request_id, w.cell, w.k, g.* FROM wins w JOIN grid g
    ON g.pickup_datetime BETWEEN w.ws AND w.we AND g.dropoff_datetime BETWEEN w.ws AND w.we
),
ranked AS ({_request_ranks("coords")}
  UNION ALL {_request_ranks("cell")}
),
routes AS (
  SELECT request_id,
         list({{'startcell': startcell, 'endcell': endcell, 'count': count}} ORDER BY rn) AS routes
  FROM ranked WHERE rn <= k GROUP BY request_id
)
SELECT w.request_id, timezone('UTC', w.ws) AS window_start, timezone('UTC', w.we) AS window_end,
       coalesce(r.routes, []) AS routes, w.delay_in_sec
FROM wins w LEFT JOIN routes r USING (request_id)"""

_HISTORY_SPREAD = ",\n  ".join(
    f"routes[{i}].startcell AS start_cell_id_{i}, routes[{i}].endcell AS end_cell_id_{i}"
    for i in range(1, REPORT_SLOTS + 1)
)

APPEND_REPORT_HISTORY_SQL = f"""
SELECT request_id, window_start AS pickup_datetime, window_end AS dropoff_datetime,
  {_HISTORY_SPREAD},
  delay_in_sec
FROM ({REPORT_REQUESTS_JOB_SQL})
WHERE request_id IN (SELECT request_id FROM report_requests WHERE coalesce(top_k, {TOP_K}) = {TOP_K})"""


_CELLED = f"SELECT *, {_STARTCELL} AS startcell, {_ENDCELL} AS endcell FROM taxi_trips WHERE {_CLEAN} AND {_GRID}"

DRIVER_SHIFTS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(dropoff_datetime > lag(dropoff_datetime) OVER w + INTERVAL 4 HOUR, false) AS opens
  FROM ({_CELLED}) WHERE hack_license IS NOT NULL
  WINDOW w AS (PARTITION BY hack_license ORDER BY dropoff_datetime)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY hack_license ORDER BY dropoff_datetime) AS shift FROM marked
)
SELECT hack_license, timezone('UTC', min(dropoff_datetime)) AS first_dropoff, timezone('UTC', max(dropoff_datetime)) AS last_dropoff,
       count(*) AS trips, count(DISTINCT medallion) AS taxis, sum(total_amount) AS takings
FROM numbered GROUP BY hack_license, shift"""

HOURLY_CELL_FLOW_SQL = f"""
WITH events AS (
  SELECT date_trunc('hour', timezone('UTC', pickup_datetime)) AS hour, startcell AS cell_id, 1 AS up, 0 AS off FROM ({_CELLED})
  UNION ALL SELECT date_trunc('hour', timezone('UTC', dropoff_datetime)), endcell, 0, 1 FROM ({_CELLED})
),
hourly AS (SELECT hour, cell_id, sum(up) AS pickups, sum(off) AS dropoffs FROM events GROUP BY hour, cell_id)
SELECT *, sum(dropoffs - pickups) OVER (PARTITION BY cell_id ORDER BY hour) AS balance FROM hourly"""

NEXT_FARE_WAIT_BY_CELL_SQL = f"""
WITH trips AS (SELECT * FROM ({_CELLED}) WHERE medallion IS NOT NULL AND pickup_datetime < dropoff_datetime),
waits AS (
  SELECT t.endcell AS cell_id, epoch_us(n.pickup_datetime) - epoch_us(t.dropoff_datetime) AS wait
  FROM trips t ASOF LEFT JOIN (SELECT DISTINCT medallion, pickup_datetime FROM trips) n
    ON t.medallion = n.medallion AND t.dropoff_datetime <= n.pickup_datetime
)
SELECT cell_id, count(*) AS dropoffs, count(wait) AS followed, median(wait / 1e6) AS median_wait_sec FROM waits GROUP BY cell_id"""

SUSPECT_FARES_SQL = f"""
WITH fares AS (SELECT * FROM ({_CELLED}) WHERE fare_amount IS NOT NULL),
usual AS (SELECT startcell, endcell, count(*) AS route_trips, median(fare_amount) AS median_fare FROM fares GROUP BY startcell, endcell)
SELECT medallion, hack_license, timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       fare_amount, startcell, endcell, route_trips, median_fare
FROM fares JOIN usual USING (startcell, endcell)
WHERE route_trips >= 3 AND (fare_amount > 5 * median_fare OR 5 * fare_amount < median_fare)"""

LOAD_TRIP_STORE_JOB_SQL = f"""
SELECT line_id, source_file, CAST(dropoff_datetime AS DATE) AS trip_date, {_COLS}
FROM ({PARSED_LINES_SQL}) WHERE {_CLEAN} AND {_GRID}
QUALIFY row_number() OVER (PARTITION BY {_COLS} ORDER BY source_file, line_id) = 1"""

REPAIR_REPORT_ARCHIVE_JOB_SQL = """
WITH mended AS (
  SELECT line_id, written_at, line AS before,
         array_to_string(list_transform(string_split(line, '|'), lambda f: CASE WHEN regexp_full_match(f, 'NULL(,NULL)+') THEN replace(f, ',', '|') ELSE f END), '|') AS line
  FROM report_lines
)
SELECT line_id, timezone('UTC', written_at) AS written_at, line, line <> before AS repaired
FROM mended WHERE len(string_split(line, '|')) = 23"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries SQL can state exactly."""
    return {
        "clean_trips": CLEAN_TRIPS_SQL,
        "clean_grid_trips": CLEAN_GRID_TRIPS_SQL,
        "rejected_trips": REJECTED_TRIPS_SQL,
        "rule_failure_counts": RULE_FAILURE_COUNTS_SQL,
        "cleaning_funnel": CLEANING_FUNNEL_SQL,
        "replay_window": REPLAY_WINDOW_SQL,
        "replay_window_trips": REPLAY_WINDOW_TRIPS_SQL,
        "assign_cells": ASSIGN_CELLS_SQL,
        "cells_from_grid_map": CELLS_FROM_GRID_MAP_SQL,
        "route_counts": ROUTE_COUNTS_SQL,
        "cell_route_counts": CELL_ROUTE_COUNTS_SQL,
        "top_routes": TOP_ROUTES_SQL,
        "top_cell_routes": TOP_CELL_ROUTES_SQL,
        "live_top_routes": LIVE_TOP_ROUTES_SQL,
        "routes_report": ROUTES_REPORT_SQL,
        "cell_routes_report": CELL_ROUTES_REPORT_SQL,
        "ranking_slots": RANKING_SLOTS_SQL,
        "top_routes_all_time": TOP_ROUTES_ALL_TIME_SQL,
        "top_cell_routes_all_time": TOP_CELL_ROUTES_ALL_TIME_SQL,
        "all_time_route_counts": ALL_TIME_ROUTE_COUNTS_SQL,
        "export_clean_trips": CLEAN_GRID_TRIPS_SQL,
        "export_top_routes": TOP_ROUTES_SQL,
        "report_delay": REPORT_DELAY_SQL,
        "top_routes_every_window": TOP_ROUTES_EVERY_WINDOW_SQL,
        "top_cell_routes_every_window": TOP_CELL_ROUTES_EVERY_WINDOW_SQL,
        "sliding_route_counts": SLIDING_ROUTE_COUNTS_SQL,
        "sliding_top_routes": SLIDING_TOP_ROUTES_SQL,
        "sliding_top_cell_routes": SLIDING_TOP_CELL_ROUTES_SQL,
        "ingest_trip_files": INGEST_TRIP_FILES_SQL,
        "stream_clean_trips": STREAM_CLEAN_TRIPS_SQL,
        "malformed_trip_lines": MALFORMED_TRIP_LINES_SQL,
        "late_trips": LATE_TRIPS_SQL,
        "read_report_lines": READ_REPORT_LINES_SQL,
        "write_report_text": WRITE_REPORT_TEXT_SQL,
        "report_requests_job": REPORT_REQUESTS_JOB_SQL,
        "append_report_history": APPEND_REPORT_HISTORY_SQL,
        "driver_shifts": DRIVER_SHIFTS_SQL,
        "hourly_cell_flow": HOURLY_CELL_FLOW_SQL,
        "next_fare_wait_by_cell": NEXT_FARE_WAIT_BY_CELL_SQL,
        "suspect_fares": SUSPECT_FARES_SQL,
        "load_trip_store_job": LOAD_TRIP_STORE_JOB_SQL,
        "repair_report_archive_job": REPAIR_REPORT_ARCHIVE_JOB_SQL,
    }
