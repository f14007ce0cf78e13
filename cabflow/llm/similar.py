"""Join documents whose sets of word n-grams are alike.

MinHash signatures, cut into bands, bring pairs of likely partners together:
documents that agree in any band get connected. Within each connected group, all
documents are then compared by their full n-gram sets, so a link never rests
on a signature alone. Exact copies are compared once, and large groups are cut into blocks
that tasks compare two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import saved, words
from cabflow.llm.components import components

NGRAM = 5
# 20 bands of 6 rows: a pair of likeness 0.8 meets with a probability of 0.998, one of 0.3 with 0.015.
BANDS, ROWS = 20, 6
DOCUMENTS_PER_BLOCK = 1000
SHINGLES_PER_STEP = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column, ngram: int = NGRAM) -> Column:
    """Hashes of the words; a text shorter than one n-gram is filled up to it, one without words stays empty."""
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.when((F.size(hashes) > 0) & (F.size(hashes) < ngram), F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), F.lit(ngram) - F.size(hashes)))).otherwise(hashes)


def ngrams(lists: pa.ListArray, ngram: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every list of word hashes, and how many each list has."""
    lengths = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    counts = np.maximum(lengths - ngram + 1, 0)
    hashed = np.zeros(max(len(flat) - ngram + 1, 0), np.uint64)
    for k in range(ngram):
        hashed = (hashed ^ flat[k : k + len(hashed)]) * MIX
        hashed ^= hashed >> np.uint64(29)
    starts = np.cumsum(lengths) - lengths
    places = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return hashed[places], counts


def band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key for each band of each document with shingles: equal keys, equal parts of the signatures."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(20130312).integers(1, 1 << 32, (bands * rows, 2), np.uint64).astype(np.uint32) | np.uint32(1)
    starts = np.cumsum(counts) - counts
    keys = np.zeros((len(counts), bands), np.uint64)
    for band in range(bands):
        for row in range(rows):
            factor, mask = seeds[band * rows + row]
            mixed = (short ^ mask) * factor
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            keys[:, band] = (keys[:, band] ^ np.minimum.reduceat(mixed, starts)) * MIX
            keys[:, band] ^= keys[:, band] >> np.uint64(31)
        keys[:, band] += np.uint64(band)
    return keys.view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the last column, word hashes, into band keys."""
    for batch in batches:
        sizes = np.cumsum(np.diff(batch.column(batch.num_columns - 1).offsets.to_numpy()))
        cuts = np.unique([0, *np.searchsorted(sizes, np.arange(SHINGLES_PER_STEP, sizes[-1] if len(sizes) else 0, SHINGLES_PER_STEP)), batch.num_rows])
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(begin, end - begin)
            shingles, counts = ngrams(part.column(part.num_columns - 1))
            full = counts > 0
            keys = band_keys(shingles, counts[full], BANDS, ROWS) if full.any() else np.zeros((0, BANDS), np.int64)
            offsets = np.cumsum([0, *(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))], names=[*part.schema.names[:-1], "keys"])


def compare(threshold: float):
    """A function that compares the documents of one pair of blocks (or one block with itself) by their n-gram sets.

    It gives each document with a link the copies that it links to, and an edge to a document of its group.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, block, copies = (group.column(c).to_numpy() for c in ("node", "block", "copies"))
        shingles, counts = ngrams(group.column("hashes").combine_chunks() if isinstance(group.column("hashes"), pa.ChunkedArray) else group.column("hashes"))
        owner = np.repeat(np.arange(len(node)), counts)
        order = np.lexsort((owner, shingles))
        shingles, owner = shingles[order], owner[order]
        fresh = np.append(True, (np.diff(shingles) != 0) | (np.diff(owner) != 0)) if len(shingles) else np.zeros(0, bool)
        shingles, owner = shingles[fresh], owner[fresh]  # sets, in the order of shingles
        size = np.bincount(owner, minlength=len(node))
        run_start = np.flatnonzero(np.append(True, np.diff(shingles) != 0)) if len(shingles) else np.zeros(0, int)
        run_of = np.repeat(np.arange(len(run_start)), np.diff(run_start, append=len(shingles)))
        run_end = np.append(run_start[1:], len(shingles))
        by_owner = np.argsort(owner, kind="stable")
        begin = np.cumsum(size) - size
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        own_block = block.min() == block.max() and group.column("other")[0].as_py() == block[0]
        for k in range(len(node)):
            runs = run_of[by_owner[begin[k] : begin[k] + size[k]]]
            lengths = run_end[runs] - run_start[runs]
            spots = np.arange(lengths.sum()) + np.repeat(run_start[runs] - (np.cumsum(lengths) - lengths), lengths)
            common = np.bincount(owner[spots], minlength=len(node))
            alike = common >= threshold * (size[k] + size - common) - 1e-9
            alike[k] = False
            if not own_block:
                alike &= block != block[k]
            partners = np.flatnonzero(alike & (common > 0))
            links[k] = copies[partners].sum()
            for other in partners:
                a, b = top(k), top(other)
                if a != b:
                    root[max(a, b)] = min(a, b)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "linked": node[[top(k) for k in found]] if len(found) else np.zeros(0, np.int64)})

    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by a Jaccard likeness of word 5-grams of ``threshold`` or more.

    ``docs`` has doc_id (whole number, unique) and text; other columns are ignored. Returns doc_id, group_id (the smallest
    doc_id of the documents linked to it directly or through others, or its own), n_links (documents it is linked to directly, with all
    their copies) and n_copies (documents of the very same text, with itself). Texts without words, null ones
    too, have no links. Texts of fewer than five words are alike only if they have the same words.
    """
    hashed = docs.select("doc_id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text")).otherwise(F.concat(F.lit("none "), F.col("doc_id").cast("string"))).alias("same"), word_hashes(F.col("text")).alias("hashes"))
    signed = saved(hashed.mapInArrow(signatures, "doc_id long, same string, keys array<long>"), "signatures")
    texts = saved(signed.groupBy("same").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")), "texts")

    banded = texts.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    likely = components(banded.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))

    blocks = F.ceil(F.col("size") / DOCUMENTS_PER_BLOCK).cast("int")
    members = likely.join(likely.groupBy("component").agg(F.count("*").alias("size")), "component").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.join(texts.select("node", "copies"), "node").select("node", "component", "copies", "block", "blocks")
    bodies = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node").select("node", "component", "copies", "block", "blocks", word_hashes(F.col("text")).alias("hashes"))
    dealt = bodies.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("block", "with"), "other": F.greatest("block", "with")})
    compared = saved(dealt.select("component", "low", "other", "node", "block", "copies", "hashes").groupBy("component", "low", "other").applyInArrow(compare(threshold), "node long, links long, linked long"), "links")

    groups = components(compared.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = texts.select("same", "node", "copies").join(groups, "node", "left").join(links, "node", "left")
    return signed.select("doc_id", "same").join(labelled, "same").select(
        "doc_id",
        F.coalesce("component", "node").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("copies").alias("n_copies"),
    )
