"""Report requests: many reports in one distributed plan.

Each request names its own mode, window length, depth and route key.  All
requests are answered together:

1. Requests are normalized (live only for the exact flag ``Y``, cells only
   for the exact key ``cell``, defaults for nulls) and their windows computed;
   replay windows share the latest clean in-grid drop-off.
2. Identical windows are answered once.
3. Windows that end on the same day are answered together. Their trips are dealt by pair of cells, each trip once, so that
   a task has all trips of a pair, and of each exact route in it, and can count them in every window that holds them.
4. A task passes on only its first routes of each window, as many as a request asks for. What is shuffled is therefore mostly
   the trips, once each, however many windows hold them.
5. Each request takes its own first k routes, as a rank-sorted array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_GRID, TOP_K, WINDOW_MINUTES, Grid
from cabflow.functions.clock import elapsed_seconds, minutes as minutes_interval
from cabflow.functions.parsing import fraction_timestamp
from cabflow.operators.cleaning import clean_predicate
from cabflow.operators.grid import grid_predicate
from cabflow.functions.labels import dropoff_label, pickup_label
from cabflow.operators.grid import end_cell, start_cell
from cabflow.schema import CELL_KEY, COORD_KEY
from cabflow.operators.windows import latest_kept_dropoff_micros

DAY_MICROS = 86_400_000_000
# Trips of a day's windows that one task counts at a time, about.
TRIPS_PER_GROUP = 1_000_000

ROUTE_STRUCT = "struct<startcell:string,endcell:string,count:bigint>"


def report_delay(requests: DataFrame) -> DataFrame:
    """Per request: the parsed audit start and the whole seconds until ``requested_at``.

    The start text must be ``yyyy-MM-dd HH:mm:ss`` with an optional fraction
    of one to six digits (UTC); other text or null gives a null start and a
    null delay.  The delay may be negative.
    """
    started = fraction_timestamp(F.col("job_start_text"))
    return requests.select(
        "request_id",
        started.alias("job_started_at"),
        elapsed_seconds(started, F.col("requested_at")).alias("delay_in_sec"),
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    started = fraction_timestamp(F.col("job_start_text"))
    return requests.select(
        "request_id",
        "requested_at",
        F.coalesce(F.col("live_flag") == "Y", F.lit(False)).alias("live"),
        F.coalesce(F.col("route_key") == "cell", F.lit(False)).alias("cell"),
        F.coalesce(F.col("window_minutes"), F.lit(WINDOW_MINUTES)).alias("minutes"),
        F.coalesce(F.col("top_k"), F.lit(TOP_K)).alias("k"),
        elapsed_seconds(started, F.col("requested_at")).alias("delay_in_sec"),
    )


def request_windows(requests: DataFrame, replay_end_micros: int | None) -> DataFrame:
    """Add each request's closed window ``[window_start, window_end]``."""
    norm = normalize_requests(requests)
    replay_end = (
        F.lit(None).cast("timestamp")
        if replay_end_micros is None
        else F.timestamp_micros(F.lit(replay_end_micros))
    )
    end = F.when(F.col("live"), F.col("requested_at")).otherwise(replay_end)
    return norm.withColumn("window_end", end).withColumn(
        "window_start", F.col("window_end") - minutes_interval(F.col("minutes"))
    )


def _packed_ends() -> list[Column]:
    """A trip's ends, each as one number where it lies on whole millionths of a degree, as most do, else as coordinates.

    This halves what a trip takes in a shuffle. :func:`_unpacked_ends` gives back the same coordinates.
    """
    columns = []
    for end in ("pickup", "dropoff"):
        lon, lat = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
        x, y = F.rint(lon * 1e6), F.rint(lat * 1e6)
        whole = (F.abs(lon) <= 360) & (F.abs(lat) <= 360) & (x / 1e6 == lon) & (y / 1e6 == lat)
        columns.append(F.when(whole, F.shiftleft(x.cast("long"), 32) + y.cast("long")).alias(end))
        columns += [F.when(~F.coalesce(whole, F.lit(False)), c).alias(f"{end}_{name}") for c, name in ((lon, "longitude"), (lat, "latitude"))]
    return columns


def _unpacked_ends() -> list[Column]:
    columns = []
    for end in ("pickup", "dropoff"):
        y = F.shiftright(F.shiftleft(end, 32), 32)
        x = F.shiftright(F.col(end) - y, 32)
        columns += [F.coalesce(v / 1e6, F.col(f"{end}_{name}")).alias(f"{end}_{name}") for v, name in ((x, "longitude"), (y, "latitude"))]
    return columns


def deal_trips(trips: DataFrame, groups: int, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Bring all trips of a part and a pair of cells together, and label their cells.

    ``trips`` has a part, both coordinates and an earlier and a later time. Labels are made after the shuffle, and again
    before it only to choose a group.
    """
    group = F.pmod(F.xxhash64(start_cell(grid), end_cell(grid)), F.lit(groups)).alias("group")
    dealt = trips.select(F.col("part").alias("part"), group, "earlier", "later", *_packed_ends()).repartition("part", "group")
    whole = dealt.select("part", "group", "earlier", "later", *_unpacked_ends())
    return whole.select("*", start_cell(grid).alias("startcell"), end_cell(grid).alias("endcell"))


def count_held_trips(trips: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    """Count routes in each window and keep the window's first k, or all where k is null.

    ``trips`` has all trips of its routes, with their earlier and later time; ``windows`` has start, end, cell and k.
    """
    trips = trips.sort_values("earlier", ignore_index=True)
    return pd.concat([_count_routes(trips, asked, CELL_KEY if cell else COORD_KEY) for cell, asked in windows.groupby("cell")])


def _count_routes(trips: pd.DataFrame, windows: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    """Count the routes of one kind. Cell routes have labels without coordinates, exact routes coordinates without labels."""
    grouped = trips.groupby(key, dropna=False, sort=True)
    routes = grouped.head(1)[key]
    number = grouped.ngroup().to_numpy()  # in the order that breaks ties
    routes = routes.iloc[np.argsort(number[routes.index])]
    earlier, later = trips["earlier"].to_numpy(), trips["later"].to_numpy()
    begins, ends = np.searchsorted(earlier, windows["start"]), np.searchsorted(earlier, windows["end"], "right")
    picked, counts, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, (begin, end, last, k) in enumerate(zip(begins, ends, windows["end"], windows["k"], strict=True)):
        held, count = np.unique(number[begin:end][later[begin:end] <= last], return_counts=True)
        if k < len(held):
            order = count * len(routes) - held  # higher counts first, then lower numbers
            first = np.argpartition(-order, int(k))[: max(int(k), 0)]
            held, count = held[first], count[first]
        picked.append(held)
        counts.append(count)
        owner.append(np.full(len(held), at))
    found = routes.iloc[np.concatenate(picked)].reset_index(drop=True)
    found = found.assign(**{c: np.nan for c in COORD_KEY if c not in key}, **{c: None for c in CELL_KEY if c not in key})
    spans = windows[["start", "end", "cell"]].iloc[np.concatenate(owner)].reset_index(drop=True)
    return pd.concat([spans, found[[*COORD_KEY, *CELL_KEY]]], axis=1).assign(count=np.concatenate(counts))


def window_route_counts(trips: DataFrame, windows: DataFrame, grid: Grid = DEFAULT_GRID, k: str = "null") -> DataFrame:
    """Trips per window and route, of the trips with both times inside the window.

    ``windows`` has distinct (window_start, window_end, cell). With ``k``, an expression over its columns, a window's first
    k routes are among those returned, with their full counts, and most others are left out.
    """
    pickup, dropoff = F.unix_micros("pickup_datetime"), F.unix_micros("dropoff_datetime")
    timed = trips.where("pickup_datetime is not null and dropoff_datetime is not null").select(
        *COORD_KEY, F.least(pickup, dropoff).alias("earlier"), F.greatest(pickup, dropoff).alias("later")
    )
    groups = timed.count() // TRIPS_PER_GROUP + 1

    def day(micros: Column) -> Column:
        return F.floor(micros / F.lit(DAY_MICROS))

    asked = windows.select(F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"), "cell", F.expr(k).cast("double").alias("k"))
    asked = asked.where(F.col("start") <= F.col("end")).withColumn("part", day(F.col("end")))
    parts = asked.groupBy("part").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    days = parts.withColumn("day", F.explode(F.sequence(day(F.col("first")), day(F.col("last")))))
    near = timed.withColumn("day", day(F.col("earlier"))).join(F.broadcast(days), "day").where("earlier >= first and later <= last")
    repeated = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    by = ["part", "group"]
    schema = "start long, end long, cell boolean, " + ", ".join(f"{c} double" for c in COORD_KEY) + ", startcell string, endcell string, count long"
    counted = deal_trips(near, groups, grid).groupBy(*by).cogroup(repeated.groupBy(*by)).applyInPandas(count_held_trips, schema)
    return counted.select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"), "cell", "startcell", "endcell", *COORD_KEY, "count")


def rank_mixed_routes(counts: DataFrame, k: int) -> DataFrame:
    """Rank routes per window where each window ranks exact routes or cell routes.

    A cell window's rows have null coordinates, an exact window's null labels. Ordering by count, then the
    coordinates, then the labels gives each kind its own tie rule.
    """
    group = ["window_start", "window_end", "cell"]
    spec = Window.partitionBy(*group).orderBy(
        F.col("count").desc(), *[F.col(c).asc() for c in COORD_KEY], "startcell", "endcell"
    )
    ranked = counts.withColumn("rank", F.row_number().over(spec).cast("int")).where(F.col("rank") <= F.lit(k))
    start, end = F.coalesce("startcell", pickup_label()), F.coalesce("endcell", dropoff_label())
    return ranked.select(*group, "rank", start.alias("startcell"), end.alias("endcell"), "count")


def report_requests_job(
    requests: DataFrame,
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """One row per request: its window, its first k routes in rank order, its delay."""
    keep = clean_predicate() & grid_predicate(grid)
    clean = trips.where(keep)
    asked = request_windows(requests, latest_kept_dropoff_micros(trips, keep))
    windows = (
        asked.where(F.col("window_end").isNotNull())
        .groupBy("window_start", "window_end", "cell")
        .agg(F.max("k").alias("k"))
    )
    span = windows.agg(
        F.max("k").alias("k"),
        F.unix_micros(F.min("window_start")).alias("lo"),
        F.unix_micros(F.max("window_end")).alias("hi"),
    ).first()
    max_k = span["k"] or 0
    if span["lo"] is not None:
        # Literal bounds over all windows reach the scan and skip row groups outside them.
        lo, hi = F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"]))
        clean = clean.where(F.col("pickup_datetime").between(lo, hi) & F.col("dropoff_datetime").between(lo, hi))
    ranked = rank_mixed_routes(window_route_counts(clean, windows, grid, "k"), max_k)
    picked = (
        asked.select("request_id", "window_start", "window_end", "cell", "k")
        .join(ranked, ["window_start", "window_end", "cell"])
        .where(F.col("rank") <= F.col("k"))
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "startcell", "endcell", "count"))).alias("_r"))
        .select(
            "request_id",
            F.transform(
                "_r",
                lambda r: F.struct(
                    r["startcell"].alias("startcell"), r["endcell"].alias("endcell"), r["count"].alias("count")
                ),
            ).alias("routes"),
        )
    )
    return asked.join(picked, "request_id", "left").select(
        "request_id",
        "window_start",
        "window_end",
        F.coalesce(F.col("routes"), F.array().cast(f"array<{ROUTE_STRUCT}>")).alias("routes"),
        "delay_in_sec",
    )


def spread_request_reports(answers: DataFrame, slots: int = TOP_K) -> DataFrame:
    """23-column report rows, tagged with ``request_id``, from report_requests_job rows."""
    labels = []
    for i in range(slots):
        item = F.get(F.col("routes"), i)
        labels.append(item["startcell"].alias(f"start_cell_id_{i + 1}"))
        labels.append(item["endcell"].alias(f"end_cell_id_{i + 1}"))
    return answers.select(
        "request_id",
        F.col("window_start").alias("pickup_datetime"),
        F.col("window_end").alias("dropoff_datetime"),
        *labels,
        "delay_in_sec",
    )
