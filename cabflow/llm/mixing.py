"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target in words, and thereby each of its documents the same
number of copies, mostly a fraction. Rounding these one by one would miss the
targets. Instead, documents are paired: one passes words to the other, in a random
direction, until the copies of one of them are whole. A pair's total
never changes, and on average neither does anyone's share. What stays open after
a first pass over groups of documents is paired again up a reduction tree,
until one document of each source is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import saved, words

WEIGHTS = (5, 2, 1)
ROWS_PER_GROUP = 50_000
FAN_IN = 16
PLACE_BITS = 33  # monotonically_increasing_id keeps the row's place within its partition in so many bits


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Number distinct values from 0 in their order (``number``), nulls last, without one task that sees them all."""
    order = F.asc_nulls_last(column)
    placed = saved(df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", PLACE_BITS)
    before, offsets = 0, {}
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # a row for each partition
        offsets[row["part"]] = before
        before += row["count"]
    start = reduce(lambda rest, x: F.when(part == x[0], x[1]).otherwise(rest), offsets.items(), F.lit(0))
    return placed.withColumn("number", start + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)).drop("_place")


def source_targets(sizes: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Words and target of each source: ``share`` of all words, dealt by weight, but never over ``most`` times a source's own."""
    number = F.col("number") % len(WEIGHTS)
    weight = reduce(lambda rest, x: F.when(number == x[0], x[1]).otherwise(rest), enumerate(WEIGHTS), F.lit(0))
    sources = saved(numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source").withColumn("weight", weight), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit, unit, full = F.col("source_size") * most, 0.0, -1
    while True:  # each round, more sources are full and the others share what is left
        is_full = F.lit(full >= 0) & (F.col("weight") * F.lit(unit) >= limit)
        row = sources.agg(F.sum(F.when(is_full, limit)).alias("taken"), F.sum(F.when(~is_full, F.col("weight"))).alias("weights"), F.sum(is_full.cast("int")).alias("full")).first()
        if row["full"] == full or not row["weights"]:
            break
        full, unit = row["full"], (share * total - (row["taken"] or 0)) / row["weights"]
    return sources.select("source", "source_size", F.least(F.col("weight") * F.lit(unit), limit.cast("double")).alias("target"))


def settle(open_share: float, open_size: int, share: float, size: int, chance: float) -> tuple[float, float]:
    """Pass words between two documents until the share of one is 0 or 1; returns both shares."""
    gain = min((1 - open_share) * open_size, share * size)
    loss = min(open_share * open_size, (1 - share) * size)
    if chance * (gain + loss) < loss:
        return (1.0, share - gain / size) if gain < share * size else (open_share + gain / open_size, 0.0)
    return (0.0, share + loss / size) if loss < (1 - share) * size else (open_share - loss / open_size, 1.0)


def pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair the documents of each run of equal (group, source); at most one of each run stays open."""
    run, held = None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False, name=None):
            doc_id, source, size, whole, share, chance, group = row
            if run != (group, source):
                if held:
                    done.append(held)
                run, held = (group, source), None
            if held:
                first, second = settle(held[4], held[2], share, size, chance)
                if 0 < first < 1:
                    done.append((doc_id, source, size, whole, second, chance, group))
                    held = (*held[:4], first, *held[5:])
                    continue
                done.append((*held[:4], first, *held[5:]))
                share = second
            held = (doc_id, source, size, whole, share, chance, group)
            if not 0 < share < 1:
                done.append(held)
                held = None
        yield pd.DataFrame(done, columns=batch.columns)
    if held:
        yield pd.DataFrame([held], columns=batch.columns)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Decide how many ``copies`` (0, 1 or 2) of each document the mix takes.

    ``docs`` has doc_id (unique), source and text; other columns are ignored. Returns doc_id,
    source, size (words), source_size, target (words of the source) and copies. The words
    that a source gives differ from its target by less than one document. Documents without words are
    never taken; null is a source like any other. The same rows always give the same mix, in any order.
    """
    sizes = saved(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    copies = F.col("target") / F.col("source_size")
    groups = max(1, math.ceil(sizes.count() / ROWS_PER_GROUP))
    shared = sizes.join(targets, same_source).withColumn("whole", F.when(F.col("size") > 0, F.floor(copies)).otherwise(0).cast("long"))
    rows = shared.select(
        "doc_id", "source", "size", "whole",
        F.when(F.col("size") > 0, copies - F.col("whole")).otherwise(0.0).alias("share"),
        ((F.xxhash64("doc_id", F.lit("mix")).bitwiseAND((1 << 53) - 1)) / float(1 << 53)).alias("chance"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"),
    )
    is_open = (F.col("share") > 0) & (F.col("share") < 1)
    settled = [rows.where(~is_open)]
    rows = rows.where(is_open)
    while True:
        paired = saved(rows.repartition("group", "source").sortWithinPartitions("group", "source", F.desc("size"), "doc_id").mapInPandas(pair_up, rows.schema), "paired")
        settled.append(paired.where(~is_open))
        rows = paired.where(is_open)
        if groups == 1:
            break
        groups = math.ceil(groups / FAN_IN)
        rows = rows.withColumn("group", F.floor(F.col("group") / FAN_IN))
    settled.append(rows.withColumn("share", (F.col("chance") < F.col("share")).cast("double")))
    decided = reduce(DataFrame.unionByName, settled).select("doc_id", "source", "size", (F.col("whole") + F.col("share")).cast("int").alias("copies"))
    return decided.join(targets, same_source).drop("_source")
