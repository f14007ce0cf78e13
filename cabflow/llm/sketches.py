"""Find near duplicates by SetSketch registers.

Each register of a sketch keeps the smallest of the exponentially distributed values that the members
of a set draw for it, rounded down to a power of ``STEP``. Sketches of parts merge to that of the whole, and
registers of like sets are mostly equal. Groups of registers are therefore keys that bring likely pairs
together. How often one of two sketches has the smaller value tells, with the sizes of the sets, how
alike they are. Pairs that may be alike enough are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import join_frequent, saved
from cabflow.llm.components import components
from cabflow.llm.wordhash import CASELESS, MIX, counted, hashed_words, mixed

NGRAM = 3
# 24 groups of 6 registers: sets of likeness 0.85 share a key with a probability of 0.99999.
GROUPS, PER_GROUP = 24, 6
REGISTERS = GROUPS * PER_GROUP
STEP = 1.02
LOWEST = -(1 << 15)
# Estimates vary by 0.03 around a true likeness of 0.85, so pairs estimated under this one needn't be compared.
MARGIN = 0.15
PAIRS_PER_TASK = 2000
WORDS_PER_BLOCK = 500_000


def shingles(lists: pa.ListArray, ngram: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every list of word hashes, and their number; a shorter list is one n-gram."""
    lengths = np.diff(lists.offsets.to_numpy())
    filled = np.where(lengths > 0, np.maximum(lengths, ngram), 0)
    flat = np.zeros(filled.sum() + ngram, np.uint64)
    begin = np.cumsum(filled) - filled
    flat[np.arange(lengths.sum()) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)] = lists.flatten().to_numpy().view(np.uint64)
    hashed = np.zeros(len(flat) - ngram, np.uint64)
    for k in range(ngram):
        hashed = mixed(hashed ^ flat[k : k + len(hashed)])
    counts = np.maximum(filled - ngram + 1, 0)
    return hashed[np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)], counts


def distinct(members: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of each set once, and their number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((members, owner))
    members, owner = members[order], owner[order]
    fresh = np.ones(len(members), bool)
    fresh[1:] = (members[1:] != members[:-1]) | (owner[1:] != owner[:-1])
    return members[fresh], np.bincount(owner[fresh], minlength=len(counts))


def sketch(members: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The registers of each set, a row for each; none of the sets may be empty."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(20130315).integers(1, 1 << 32, (REGISTERS, 2), np.uint64).astype(np.uint32) | np.uint32(1)
    starts = np.cumsum(counts) - counts
    least = np.empty((len(counts), REGISTERS), np.uint32)
    for register, (factor, mask) in enumerate(seeds):
        drawn = (short ^ mask) * factor
        drawn ^= drawn >> np.uint32(15)
        drawn *= np.uint32(0x2C1B3C6D)
        drawn ^= drawn >> np.uint32(13)
        least[:, register] = np.minimum.reduceat(drawn, starts)
    # The smallest uniform value gives the smallest exponential one.
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.maximum(np.floor(np.log(exponential) / np.log(STEP)), LOWEST).astype(np.int16)


def merged(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.minimum(first, second)


def likeness_slope(first: np.ndarray, second: np.ndarray, first_size: np.ndarray, second_size: np.ndarray, at: float) -> np.ndarray:
    """Whether the likelihood of the registers still rises with the sets' Jaccard likeness ``at`` this value.

    The likelihood has one peak, so it rises exactly where the estimated likeness lies above. Rows of registers and sizes belong together.
    """
    share = first_size / (first_size + second_size)

    def chance(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = 1 - np.clip(value, 0, 1) * (STEP - 1) / STEP
        return np.maximum(-np.log(inside) / np.log(STEP), 1e-12), (STEP - 1) / STEP / inside / np.log(STEP)

    smaller, larger = (first < second).sum(1), (first > second).sum(1)
    in_first, slope_first = chance(share - at * (1 - share))  # the first set has the smaller value
    in_second, slope_second = chance(1 - share - at * share)
    same = np.maximum(1 - in_first - in_second, 1e-12)
    equal = first.shape[1] - smaller - larger
    return equal * (slope_first * (1 - share) + slope_second * share) / same - smaller * slope_first * (1 - share) / in_first - larger * slope_second * share / in_second


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Size, fingerprint, registers and group keys of the set of each text; texts without words have only size 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, lists in hashed_words(batch.column(1), letters=CASELESS):
                members, counts = distinct(*shingles(lists))
                full = counts > 0
                registers = sketch(members, counts[full]) if full.any() else np.zeros((0, REGISTERS), np.int16)
                keys = np.repeat(np.arange(GROUPS, dtype=np.uint64)[None], len(registers), axis=0)
                for register in range(PER_GROUP):
                    keys = mixed(keys * MIX ^ registers[:, register::PER_GROUP].astype(np.uint64))
                total = np.append(np.uint64(0), np.cumsum(mixed(members + MIX), dtype=np.uint64))
                ends = np.cumsum(counts)
                same = total[ends] - total[ends - counts]
                empty = pa.array(~full)
                packed = pa.array([r.tobytes() for r in registers], pa.binary()).take(pa.array(np.cumsum(full) - 1, mask=~full)) if full.any() else pa.nulls(len(full), pa.binary())
                offsets = pa.array(np.append(0, np.cumsum(full * GROUPS)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(lists)), pa.array(counts.astype(np.int64)), pa.array(same.view(np.int64), mask=np.asarray(empty)), packed, pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))],
                    names=["doc_id", "size", "same", "registers", "keys"],
                )

    return docs.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, size long, same long, registers binary, keys array<long>")


def possible(threshold: float):
    """Keep the pairs whose registers allow the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int16).reshape(-1, REGISTERS) for c in ("first_registers", "registers"))
                a, b = (batch.column(c).to_numpy().astype(float) for c in ("first_size", "size"))
                good = (likeness_slope(first, second, a, b, threshold - MARGIN) >= 0) & (np.minimum(a, b) >= threshold * np.maximum(a, b) - 1e-9)
                yield pa.RecordBatch.from_arrays([batch.column("first"), batch.column("node")], names=["first", "node"]).filter(pa.array(good))

    return run


def alike(percent: int):
    """Keep the pairs whose full sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            texts = pa.concat_arrays([batch.column("text"), batch.column("first_text")])
            order = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()  # the texts of a pair next to each other
            held = None
            for begin, lists in hashed_words(texts.take(pa.array(order)), letters=CASELESS):
                members, counts = distinct(*shingles(lists))
                if held is not None:  # the first text of this step belongs to the last one of the step before
                    members, counts, begin = np.concatenate([held, members]), np.append(len(held), counts), begin - 1
                ends = np.cumsum(counts)
                odd = len(counts) % 2
                held = members[ends[-1] - counts[-1] :] if odd else None
                if odd:
                    members, counts = members[: ends[-1] - counts[-1]], counts[:-1]
                pair = np.repeat(np.arange(len(counts) // 2), counts.reshape(-1, 2).sum(1))
                by = np.lexsort((members, pair))
                twice = (members[by][1:] == members[by][:-1]) & (pair[by][1:] == pair[by][:-1])
                common = np.bincount(pair[by][1:][twice], minlength=len(counts) // 2)
                good[begin // 2 : begin // 2 + len(common)] = (100 * common >= percent * (counts.reshape(-1, 2).sum(1) - common)) & (common > 0)
            yield pa.RecordBatch.from_arrays([batch.column("first"), batch.column("node")], names=["a", "b"]).filter(pa.array(good))

    return run


def compared(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (first, node) whose texts are alike. The pairs of a frequent first text are dealt to many tasks."""
    shares = pairs.groupBy("first").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).cast("int").alias("tasks"))
    firsts = texts.select(F.col("node").alias("first"), F.col("text").alias("first_text")).join(shares, "first").select("first", "first_text", F.explode(F.sequence(F.lit(1), "tasks")).alias("task"))
    dealt = pairs.join(shares, "first").select("first", "node", (F.pmod(F.xxhash64("node"), "tasks") + 1).cast("int").alias("task"))
    return dealt.join(texts, "node").join(firsts, ["first", "task"]).select("first", "node", "text", "first_text").mapInArrow(alike(percent), "a long, b long")


def all_alike(percent: int):
    """A function that compares the texts of two blocks, or within one, unless their labels are equal already, and connects the alike ones."""
    def run(group: pa.Table) -> pa.Table:
        node, label, block = (group.column(c).to_numpy() for c in ("node", "label", "block"))
        parts = [distinct(*shingles(lists)) for _, lists in hashed_words(group.column("text").combine_chunks(), letters=CASELESS)]
        members, size = (np.concatenate(x) for x in zip(*parts, strict=True))
        owner = np.repeat(np.arange(len(node)), size)
        order = np.argsort(members, kind="stable")
        opens = np.diff(members[order], prepend=~members[order][:1]) != 0
        start = np.flatnonzero(opens)
        many = np.diff(start, append=len(order))  # texts that hold each member
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(opens) - 1
        holders, begin = owner[order], np.append(0, np.cumsum(size))
        kinds, root = np.unique(label, return_inverse=True)
        found = []
        for k in range(len(node)):
            if (root == root[k]).all():
                continue
            own = place[begin[k] : begin[k + 1]]
            own = own[many[own] > 1]
            common = np.bincount(holders[np.repeat(start[own], many[own]) + counted(many[own])], minlength=len(node))
            linked = (100 * common >= percent * (size[k] + size - common)) & (common > 0) & (root != root[k])
            if block.min() != block.max():
                linked &= block != block[k]
            for other in np.flatnonzero(linked):
                if root[other] != root[k]:
                    found.append((node[k], node[other]))
                    root[root == root[other]] = root[k]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def compared_in_blocks(texts: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Links between the texts of buckets (key, node, label, size) whose labels differ.

    Texts connected by buckets form a group; groups are cut into blocks of about WORDS_PER_BLOCK, and tasks compare two blocks each.
    """
    nearby = components(buckets.join(buckets.groupBy("key").agg(F.min("node").alias("low")), "key").select(F.col("node").alias("a"), F.col("low").alias("b"))).withColumnRenamed("component", "group")
    members = saved(nearby.join(buckets.select("node", "label", "size").distinct(), "node"), "open-texts")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / WORDS_PER_BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    own = join_frequent(members, blocks, ["group"], members.count()).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = own.join(texts, "node").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    return dealt.select("group", "low", "high", "node", "label", "block", "text").groupBy("group", "low", "high").applyInArrow(all_alike(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents that are linked by sets of word 3-grams with a Jaccard likeness of ``percent`` or more.

    ``docs`` has a whole-number, unique key and a text. Returns doc_id, size (of the set) and component_id: the smallest doc_id that
    links lead to, directly or through others. Case counts only beyond ASCII. A text of one or two words has these as its only member; null texts, and
    those without words, have none and no links.

    Texts that share a key are compared with the first of them, which connects most copies. Only where texts
    that share a key are still apart after this, all of them are compared with each other.
    """
    sketched = saved(sketches(docs, key, text), "sketches")
    nodes = saved(sketched.where("size > 0").groupBy("same", "size").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"), F.any_value("registers").alias("registers"), F.any_value("keys").alias("keys")), "sets")
    documents, sets = sketched.count(), nodes.count()

    keys = nodes.select("node", "size", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(join_frequent(keys, shared, ["key"], GROUPS * sets), "buckets")
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    texts = saved(texts.join(buckets.select("node").distinct(), "node"), "bucket-texts")

    pairs = saved(buckets.where("node != first").select("first", "node").distinct(), "pairs")
    firsts = nodes.select(F.col("node").alias("first"), F.col("size").alias("first_size"), F.col("registers").alias("first_registers")).join(pairs.groupBy("first").agg(F.count("*").alias("n")), "first")
    with_sizes = join_frequent(pairs, firsts, ["first"], pairs.count()).join(nodes.select("node", "size", "registers"), "node")
    likely = saved(with_sizes.mapInArrow(possible(percent / 100), "first long, node long"), "likely-pairs")
    links = saved(compared(texts, likely, percent), "links")
    labels = saved(components(links), "labels")

    labelled = buckets.join(labels, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("label"))
    apart = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high").select("key", "n")
    more = compared_in_blocks(texts, saved(join_frequent(labelled, apart, ["key"], GROUPS * sets), "open-buckets"), percent)
    labels = components(links.unionAll(more)).withColumnRenamed("component", "component_id")

    named = saved(nodes.select("same", "size", "node", "n").join(labels, "node", "left").select("same", "size", F.coalesce("component_id", "node").alias("component_id"), "n"), "named")
    worded = join_frequent(sketched.where("size > 0").select("doc_id", "same", "size"), named, ["same", "size"], documents)
    return worded.select("doc_id", "size", "component_id").unionAll(sketched.where("size = 0").select("doc_id", "size", "doc_id"))
