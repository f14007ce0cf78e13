"""Remove passages that repeat across documents.

A repeated passage may stand anywhere, also in the middle of a paragraph, so
paragraphs aren't taken as the author set them: each text is cut into
paragraphs of twenty words that begin where its wording says so. Every run of
``PICK_FROM`` word 5-grams begins a paragraph at the one with the smallest hash.
Two texts that share over fifty words therefore have a paragraph in common.

MinHash bands bring paragraphs of different documents together that may be alike, their full sets of word
5-grams decide, and connected components cluster them. Of each cluster, the
document with the smallest number keeps its paragraph. The words between two removed paragraphs, and
those before and after them, are removed as far as an earlier document has the same ones there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import join_frequent, saved, saved_for_now
from cabflow.llm.components import components
from cabflow.llm.similar import NGRAM, band_keys, ngrams
from cabflow.llm.wordhash import BASE, MIX, hashed_words, mixed, powers

PARAGRAPH_WORDS = 20
PICK_FROM = 31  # 20 + 31 = 51 words, the shortest repeat that is always found
# A repeat that goes on for more words than this beyond a paragraph has another paragraph there.
REACH = PICK_FROM - 1
WIDTH = PARAGRAPH_WORDS - NGRAM + 1
# Two sets of sixteen 5-grams that reach a likeness of 0.8 without being equal have fifteen in common. They
# meet in one of 3 bands of 4 rows with a probability of 0.94, equal ones always.
BANDS, ROWS = 3, 4
PLACE_BITS = np.uint64((1 << 28) - 1)
WORDINGS_PER_BLOCK = 1000
DESCRIBED = "doc_id long, word int, wording long, words binary, stretch long, next_word int, keys array<long>, before long, n_before int, after long, n_after int"
PAIRS_PER_STEP = 500_000


def paragraph_starts(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places in ``shingles`` at which paragraphs begin; each lies within one text."""
    if len(shingles) < PICK_FROM:
        return np.zeros(0, np.int64)
    marked = (shingles & ~PLACE_BITS) | np.arange(len(shingles), dtype=np.uint64)
    least = marked[: len(marked) - PICK_FROM + 1].copy()
    for k in range(1, PICK_FROM):
        np.minimum(least, marked[k : k + len(least)], out=least)
    ends = np.repeat(np.cumsum(counts), counts)
    places = np.arange(len(least))
    picked = np.unique(least[places + PICK_FROM <= ends[: len(least)]] & PLACE_BITS).astype(np.int64)
    return picked[picked + WIDTH <= ends[picked]]


def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each paragraph: doc_id, first word, and a key for each band."""
    for batch in batches:
        for begin, lists in hashed_words(batch.column(1)):
            shingles, counts = ngrams(lists)
            starts = paragraph_starts(shingles, counts)
            if not len(starts):
                continue
            sets = shingles[starts[:, None] + np.arange(WIDTH)]
            keys = band_keys(sets.ravel(), np.full(len(starts), WIDTH), BANDS, ROWS)
            owner = np.searchsorted(np.cumsum(counts), starts, "right")
            doc_id = batch.column(0).slice(begin, len(lists)).to_numpy()[owner]
            first = (starts - (np.cumsum(counts) - counts)[owner]).astype(np.int32)
            offsets = pa.array(np.arange(len(starts) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(first), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], names=["doc_id", "word", "keys"])


def wanted_words(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For the texts of a batch, some at a time: doc_ids, hashes of all words, where each text begins and ends in them, the text of each wanted place, and the wanted places' columns."""
    for begin, lists in hashed_words(batch.column("text")):
        part = batch.slice(begin, len(lists))
        wanted = part.column("wanted")
        owner = np.repeat(np.arange(len(lists)), np.diff(wanted.offsets.to_numpy()))
        yield part.column("doc_id").to_numpy()[owner], lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy().astype(np.int64), owner, [x.to_numpy() for x in wanted.flatten().flatten()]


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe wanted paragraphs: a hash of the wording, the words' hashes in four bytes each, the stretch up to
    the end of the next wanted one, the band keys, and the REACH words before and after it with their number."""
    for batch in batches:
        for doc_id, flat, bounds, owner, (word,) in wanted_words(batch):
            if not len(word):
                continue
            sums = np.append(np.uint64(0), np.cumsum(flat * powers(BASE, len(flat)), dtype=np.uint64))
            down = powers(pow(BASE, -1, 1 << 64), len(flat))
            at = bounds[owner] + word
            after = np.append(at[1:], at[-1])
            near = (np.append(owner[1:], -1) == owner) & (after - at <= PICK_FROM)
            wording, stretch = (mixed((sums[end + PARAGRAPH_WORDS] - sums[at]) * down[at]).view(np.int64) for end in (at, after))
            words = flat[at[:, None] + np.arange(PARAGRAPH_WORDS)]
            keys = band_keys(word_sets(words).ravel(), np.full(len(words), WIDTH), BANDS, ROWS)
            words = (words >> np.uint64(32)).astype(np.uint32)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * PARAGRAPH_WORDS), len(words), [None, pa.py_buffer(words.tobytes())]).cast(pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(word) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            # One of equal wordings is described in full, the others by its hash.
            once = np.full(len(word), -1)
            once[np.unique(wording, return_index=True)[1]] = 0
            once = pa.array(np.where(once == 0, np.arange(len(word)), 0), mask=once < 0)
            sides = []
            for begin, end in ((np.maximum(at - REACH, bounds[owner]), at), (at + PARAGRAPH_WORDS, np.minimum(at + PARAGRAPH_WORDS + REACH, bounds[owner + 1]))):
                context = mixed((sums[end] - sums[begin]) * down[np.minimum(begin, len(flat) - 1)] + (end - begin).astype(np.uint64))
                sides += [pa.array(context.view(np.int64)), pa.array((end - begin).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id), pa.array(word), pa.array(wording), packed.take(once), pa.array(stretch, mask=~near), pa.array((word + after - at).astype(np.int32), mask=~near), lists.take(once), *sides],
                names=["doc_id", "word", "wording", "words", "stretch", "next_word", "keys", "before", "n_before", "after", "n_after"],
            )


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the first word beyond a paragraph on one side, the first two, and so on, each with the paragraph's cluster and side."""
    for batch in batches:
        for doc_id, flat, bounds, owner, (word, side, cluster) in wanted_words(batch):
            at = bounds[owner] + word
            room = np.where(side > 0, bounds[owner + 1] - at - PARAGRAPH_WORDS, word)
            size = np.minimum(room, REACH)
            hashes = np.zeros((len(word), REACH), np.uint64)
            held = mixed(cluster.view(np.uint64) + side.astype(np.uint64) * MIX)
            for step in range(REACH):
                place = np.where(side > 0, at + PARAGRAPH_WORDS + step, at - 1 - step)
                held = mixed(held * MIX + flat[np.clip(place, 0, len(flat) - 1)])
                hashes[:, step] = held
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(hashes[np.arange(REACH) < size[:, None]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(word), pa.array(side), lists], names=["doc_id", "word", "side", "beyond"])


def word_sets(words: np.ndarray) -> np.ndarray:
    """Hashes of the 5-grams of paragraphs, a row for each."""
    grams = np.zeros((len(words), WIDTH), np.uint64)
    for k in range(NGRAM):
        grams = (grams ^ words[:, k : k + WIDTH]) * MIX
        grams ^= grams >> np.uint64(29)
    return grams


def unpacked(column: pa.Array) -> np.ndarray:
    """The word hashes of a column of ``described``, a row for each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PARAGRAPH_WORDS)


def alike(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that compares all wordings of each group by their full 5-gram sets and connects the alike ones.

    Its rows (block, wording, words) come in the order of blocks.
    """
    def connect(block: np.ndarray, wording: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        grams = word_sets(words)
        grams.sort(axis=1)
        fresh = np.concatenate([np.ones((len(grams), 1), bool), np.diff(grams, axis=1) != 0], axis=1)
        size = fresh.sum(1)
        marks = np.bitwise_or.reduce(np.uint64(1) << (grams >> np.uint64(58)), axis=1)
        later = np.searchsorted(block, block, "right") - np.arange(len(block)) - 1
        root = np.arange(len(block))
        total = np.cumsum(later)
        cuts = np.unique([0, *np.searchsorted(total, np.arange(PAIRS_PER_STEP, total[-1], PAIRS_PER_STEP)), len(block)])
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            many = later[begin:end]
            a = np.repeat(np.arange(begin, end), many)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
            # Sets that differ in more marks than they may differ in 5-grams can't be alike.
            close = np.bitwise_count(marks[a] ^ marks[b]) <= (1 - threshold) / (1 + threshold) * (size[a] + size[b]) + 1e-9
            a, b = a[close], b[close]
            for k in range(0, len(a), 20_000):
                x, y = a[k : k + 20_000], b[k : k + 20_000]
                common = ((grams[x][:, :, None] == grams[y][:, None, :]).any(2) & fresh[x]).sum(1)
                linked = common >= threshold * (size[x] + size[y] - common) - 1e-9
                x, y = x[linked], y[linked]
                while (root[x] != root[y]).any():
                    low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
                    np.minimum.at(root, high, low)
                    while (root[root] != root).any():
                        root = root[root]
        joined = np.flatnonzero(wording[root] != wording)
        return pa.RecordBatch.from_arrays([pa.array(wording[joined]), pa.array(wording[root[joined]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                rows = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), unpacked(batch.column(2)))
                held = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
            if held is None:
                return
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            if whole:
                yield connect(*(x[:whole] for x in held))
                held = tuple(x[whole:] for x in held)

    return run


def alike_wordings(wordings: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect all wordings that share a band key and whose full 5-gram sets reach the threshold.

    ``wordings`` has wording, words and keys.
    """
    keys = saved(wordings.select("wording", F.explode("keys").alias("key")), "keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("many", F.col("n"))
    met = join_frequent(keys, shared, ["key"], keys.count())
    # Large buckets are cut into blocks, and every two blocks are compared in a group of their own.
    blocks = F.ceil(F.col("many") / WORDINGS_PER_BLOCK).cast("int")
    dealt = met.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("wording"), F.col("blocks")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    grouped = dealt.select("wording", F.xxhash64("key", F.least("own", "with"), F.greatest("own", "with")).alias("block"))
    return grouped.join(wordings.select("wording", "words"), "wording").select("block", "wording", "words").repartition("block").sortWithinPartitions("block").mapInArrow(alike(threshold), "a long, b long")


def with_wanted(docs: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """The texts of documents with wanted places, which come in order."""
    wanted = places.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(*columns))).alias("wanted"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")


def extensions(docs: DataFrame, members: DataFrame, ends: DataFrame, total: int) -> DataFrame:
    """How many words beyond each end an earlier document with a paragraph of its cluster has as well.

    ``members`` has cluster, doc_id, word, side (1 after the paragraph and 0 before), context and room: a hash of the words on that side and their number. ``ends`` are some
    of its rows. Returns doc_id, word, side and reach. Only the first document with each context is looked at word by word.
    """
    place = ["cluster", "side"]
    contexts = saved(members.groupBy(*place, "context").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n")), "contexts")
    placed = saved(join_frequent(ends, contexts, [*place, "context"], total), "placed-ends")
    known = placed.where("doc_id > first.doc_id and room > 0").select("doc_id", "word", "side", F.col("room").alias("reach"))
    asked = placed.where("doc_id = first.doc_id and room > 0").select(*place, "doc_id", "word")

    sizes = contexts.groupBy(*place).agg(F.count("*").alias("n")).join(asked.select(*place).distinct(), place)
    compared = join_frequent(contexts.select(*place, "first"), sizes, place, total).select(*place, "first.doc_id", "first.word").unionAll(asked)
    around = saved(with_wanted(docs, compared, "word", "side", "cluster").mapInArrow(surroundings, "doc_id long, word int, side int, beyond array<long>"), "surroundings")
    each = around.select("doc_id", "word", "side", F.posexplode("beyond").alias("reach", "part"))
    repeated = each.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first < last").drop("last")
    found = join_frequent(each, repeated, ["part"], total * REACH).where("doc_id > first").groupBy("doc_id", "word", "side").agg((F.max("reach") + 1).alias("reach"))
    return known.unionAll(found.join(asked.select("doc_id", "word", "side").distinct(), ["doc_id", "word", "side"], "left_semi"))


def repeated_passages(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The passages that documents share with an earlier one.

    ``docs`` has doc_id (whole number, unique) and text; other columns are ignored. Returns a row for each document with such
    passages: doc_id, passages (arrays of begin, end: words from 0, end excluded; in order, never touching) and first_doc_ids, the documents
    that keep their paragraphs. A passage goes from the first to the last word that the documents share; words that no earlier document has there
    stay, but for the first or last word of a paragraph that is alike without being equal. Repeats within one document don't count. Null texts and those of under twenty words have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    with saved_for_now(docs.mapInArrow(paragraphs, "doc_id long, word int, keys array<long>"), "paragraphs") as rows:
        keyed = rows.select("doc_id", "word", F.explode("keys").alias("key"))
        shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first < last").select("key", "n")
        places = saved(join_frequent(keyed, shared, ["key"], BANDS * rows.count()).select("doc_id", "word").distinct(), "shared-places")
    found = saved(with_wanted(docs, places, "word").mapInArrow(described, DESCRIBED), "shared-paragraphs")
    total = found.count()

    wordings = saved(found.groupBy("wording").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.any_value("words", True).alias("words"), F.any_value("keys", True).alias("keys")), "wordings")
    clusters = saved(components(alike_wordings(wordings, threshold)).select(F.col("node").alias("wording"), "component"), "clusters")
    labelled = wordings.join(clusters, "wording", "left").select("wording", "first", "last", "n", F.coalesce("component", "wording").alias("cluster"))
    keepers = labelled.groupBy("cluster").agg(F.min("first").alias("first_doc_id"), F.max("last").alias("last")).where("first_doc_id < last").drop("last")
    members = saved(join_frequent(found.drop("words", "keys", "stretch", "next_word"), labelled.select("wording", "n", "cluster").join(keepers, "cluster"), ["wording"], total).drop("wording"), "members")
    removed = members.where("doc_id != first_doc_id")

    stretches = found.where("stretch is not null").select("doc_id", "word", "next_word", "stretch")
    again = stretches.groupBy("stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first < last").drop("last")
    joined = saved(join_frequent(stretches, again, ["stretch"], total).where("doc_id > first").select("doc_id", "word", "next_word"), "stretches")
    sided = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(name).alias("context"), F.col(f"n_{name}").alias("room")) for side, name in enumerate(("before", "after"))]))
    sides = members.select("cluster", "doc_id", "word", "first_doc_id", sided.alias("s")).select("cluster", "doc_id", "word", "first_doc_id", "s.*")
    continued = joined.selectExpr("doc_id", "inline(array(struct(word, 1 as side), struct(next_word as word, 0 as side)))")
    ends = sides.where("doc_id != first_doc_id").join(continued, ["doc_id", "word", "side"], "left_anti")

    spans = [
        removed.selectExpr("doc_id", "word as begin", f"word + {PARAGRAPH_WORDS} as end"),
        joined.selectExpr("doc_id", "word as begin", f"next_word + {PARAGRAPH_WORDS} as end"),
        extensions(docs, sides.drop("first_doc_id"), ends.drop("first_doc_id"), 2 * total).selectExpr("doc_id", f"if(side = 0, word - reach, word + {PARAGRAPH_WORDS}) as begin", f"if(side = 0, word, word + {PARAGRAPH_WORDS} + reach) as end"),
    ]
    in_order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans[0].unionAll(spans[1]).unionAll(spans[2]).withColumn("opens", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    merged = opened.withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "passage").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    passages = merged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("passages"))
    return passages.join(removed.groupBy("doc_id").agg(F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids")), "doc_id")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents, with the passages of ``found`` cut out of their texts; all rows and columns stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            if text is None or spans is None or not len(spans):
                return text
            words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
            kept, at = [], 0
            for span in spans:
                kept.append(text[at : words[span["begin"]][0]])
                at = words[span["end"]][0] if span["end"] < len(words) else len(text)
            return "".join([*kept, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, passages, strict=True)], dtype=object)

    rows = docs.select("doc_id", F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))  # so that no column name clashes
    columns = [cut("row.text", "passages").alias("text") if name == "text" else F.col(f"row.`{name}`").alias(name) for name in docs.columns]
    return rows.join(found.select("doc_id", "passages"), "doc_id", "left").select(*columns)
