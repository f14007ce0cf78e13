"""Rank all documents for each item of a stated set of queries.

Documents are reduced to the terms that some item holds, in order of frequency, so that many
share the beginning of their path in a trie. Every node of the trie bounds the scores of the documents
below it, by the greatest number of occurrences of each term and the smallest length norm.
A depth-first walk, the most promising branches first, leaves out each branch whose bound for an item
is under the scores that the item has already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import saved
from cabflow.llm.wordhash import CASELESS, hashed_words, steps_of

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
CELLS_PER_BLOCK = 4_000_000  # items times distinct terms that are searched for at once
DOCUMENTS_PER_LEAF = 32
DOCUMENTS_PER_TRIE = 10_000


def terms(texts: pa.Array) -> list[np.ndarray]:
    """The distinct terms of each text, as hashes; case counts only beyond ASCII."""
    return [np.unique(x.values.to_numpy()) for _, lists in hashed_words(texts, BETWEEN_TERMS, CASELESS) for x in lists]


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Items with their terms, in blocks of bounded size. Rows with the same key count as one item with the terms of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tolist() for x in terms(batch.column(1))], pa.list_(pa.int64()))], names=["item", "terms"])

    found = items.where(F.col(key).isNotNull()).select(key, text).mapInArrow(run, f"item {dict(items.dtypes)[key]}, terms array<long>")
    merged = found.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
    names, held, distinct = [], [], 0
    for row in merged.toLocalIterator():
        if names and (len(names) + 1) * (distinct + len(row["terms"])) > CELLS_PER_BLOCK:
            yield names, held
            names, held, distinct = [], [], 0
        names.append(row["item"])
        held.append(np.array(row["terms"], np.int64))
        distinct += len(row["terms"])
    if names:
        yield names, held


def restricted(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and those in the sorted ``vocabulary``, by place there, with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, lists in hashed_words(batch.column(1), BETWEEN_TERMS, CASELESS):
                flat, counts = lists.values.to_numpy(), np.diff(lists.offsets.to_numpy())
                place = np.minimum(np.searchsorted(vocabulary, flat), len(vocabulary) - 1)
                known = vocabulary[place] == flat
                row = np.repeat(np.arange(len(lists)), counts)[known]
                cells, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(lists) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(lists)), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array((cells % len(vocabulary)).astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
                    names=["doc", "n", "terms", "times"],
                )

    return docs.select(key, text).mapInArrow(run, f"doc {dict(docs.dtypes)[key]}, n long, terms array<int>, times array<int>")


def term_scores(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What an occurring term adds to a score, before its weight: more for more occurrences, less for longer texts."""
    return (1_000_000_000 * times) // np.maximum(1000 * times + 8 * norm, 1)


@dataclass
class Search:
    """The best documents so far of each item; ``weights`` has a row for each item and a column for each term."""

    weights: np.ndarray
    k: int
    scores: np.ndarray = field(init=False)  # best first; 0 where there is none
    docs: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.scores = np.zeros((len(self.weights), self.k))
        self.docs = np.zeros((len(self.weights), self.k), np.int64)

    def open(self, bounds: np.ndarray) -> np.ndarray:
        """Where a score of at most ``bounds`` (a row for each branch) could still be among an item's best."""
        return (bounds > 0) & (bounds >= self.scores[:, -1])

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their exact scores, a row for each."""
        for item in np.flatnonzero(self.open(scores).any(0)):
            good = np.flatnonzero((scores[:, item] > 0) & (scores[:, item] >= self.scores[item, -1]))
            held = self.scores[item] > 0
            all_scores, all_docs = np.append(self.scores[item, held], scores[good, item]), np.append(self.docs[item, held], docs[good])
            best = np.lexsort((all_docs, -all_scores))[: self.k]
            self.scores[item, : len(best)], self.docs[item, : len(best)] = all_scores[best], all_docs[best]

    def walk(self, docs: np.ndarray, norm: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search a trie of documents, given by the frequency-ordered terms of each, one document after the other.

        Documents in the order of their paths make up the trie: a node is a range of them with a common beginning.
        """
        begin = np.cumsum(counts) - counts
        paths = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(docs)), key=lambda k: paths[4 * begin[k] : 4 * (begin[k] + counts[k])]), np.int64)
        cells = np.arange(counts.sum()) + np.repeat(begin[order] - (np.cumsum(counts[order]) - counts[order]), counts[order])
        docs, norm, counts, terms, times = docs[order], norm[order], counts[order], terms[cells], times[cells]
        begin = np.append(0, np.cumsum(counts))

        def greatest(starts: np.ndarray, low: int, high: int) -> np.ndarray:
            """For each of the branches that divide [low, high) and each term, what it adds at most to a score below the branch."""
            most = np.zeros((len(starts), self.weights.shape[1]), np.int64)
            branch = np.repeat(np.searchsorted(starts, np.arange(low, high), "right") - 1, counts[low:high])
            np.maximum.at(most, (branch, terms[begin[low] : begin[high]]), times[begin[low] : begin[high]])
            return term_scores(most, np.minimum.reduceat(norm[low:high], starts - low)[:, None]).astype(float)

        waiting = [(0, len(docs), 0, np.full(len(self.weights), np.inf))]
        while waiting:
            low, high, depth, bounds = waiting.pop()
            items = np.flatnonzero(self.open(bounds))
            if not len(items):
                continue
            if high - low <= DOCUMENTS_PER_LEAF or counts[low:high].max() <= depth:
                for first in range(low, high, DOCUMENTS_PER_LEAF):
                    last = min(first + DOCUMENTS_PER_LEAF, high)
                    scores = np.zeros((last - first, len(self.weights)))
                    scores[:, items] = greatest(np.arange(first, last), first, last) @ self.weights[items].T
                    self.offer(docs[first:last], scores)
                continue
            shared = min(counts[low], counts[high - 1])
            differ = np.flatnonzero(terms[begin[low] : begin[low] + shared] != terms[begin[high - 1] : begin[high - 1] + shared])
            depth = int(differ[0]) if len(differ) else int(shared)  # the first and the last path share what all do
            step = np.where(counts[low:high] > depth, terms[np.minimum(begin[low:high] + depth, len(terms) - 1)].astype(np.int64), -1)
            starts = low + np.flatnonzero(np.append(True, np.diff(step) != 0))
            ends = np.append(starts[1:], high)
            # Small neighbouring branches go on as one.
            group = (np.cumsum(ends - starts) - 1) // DOCUMENTS_PER_LEAF
            small = ends - starts <= DOCUMENTS_PER_LEAF // 2
            opens = np.append(True, ~(small[1:] & small[:-1] & (group[1:] == group[:-1])))
            starts = starts[opens]
            ends = np.append(starts[1:], high)
            bound = np.zeros((len(starts), len(self.weights)))
            for first, last in steps_of(np.full(len(starts), self.weights.shape[1]), CELLS_PER_BLOCK):
                bound[first:last, items] = greatest(starts[first:last], int(starts[first]), int(ends[last - 1])) @ self.weights[items].T
            for branch in np.argsort(bound.max(1), kind="stable"):  # the last one is taken first
                waiting.append((int(starts[branch]), int(ends[branch]), depth + 1 if ends[branch] - starts[branch] > DOCUMENTS_PER_LEAF else depth, bound[branch]))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, equal scores by ascending key.

    ``docs`` has a whole-number key, ``items`` any key. Returns item_key, rank (from 1), key and score (a whole number). A score sums, over the item's distinct terms,
    the term's weight (the rarer in the documents, the higher) times a share that rises with its occurrences and falls with the document's length.
    Null and empty texts have no terms; items without terms, and tables without rows, give no rows. Items are searched for in blocks of
    bounded size, each with a pass over all documents.
    """
    spark = docs.sparkSession
    found = None
    for names, held in item_blocks(items, item_key, text):
        vocabulary = np.unique(np.concatenate(held))
        vectors = saved(restricted(docs, key, text, vocabulary), "term-vectors")
        total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        if not total["documents"]:
            continue
        frequency = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the block at most
            frequency[row["term"]] = row["count"]
        weight = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in frequency.tolist()])
        order = np.argsort(-frequency, kind="stable")  # most frequent first
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        weights = np.zeros((len(names), len(vocabulary)))
        for item, own in enumerate(held):
            at = np.searchsorted(vocabulary, own)
            weights[item, place[at]] = weight[at]

        def best(batches: Iterator[pa.RecordBatch], weights=weights, place=place, total=total) -> Iterator[pa.RecordBatch]:
            search = Search(weights, k)
            for batch in batches:
                for begin in range(0, len(batch), DOCUMENTS_PER_TRIE):
                    part = batch.slice(begin, DOCUMENTS_PER_TRIE)
                    counts = np.diff(part.column(2).offsets.to_numpy())
                    terms, times = place[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy().astype(np.int64)
                    owner = np.repeat(np.arange(len(part)), counts)
                    sort = np.argsort(owner * len(place) + terms)
                    norm = 10 + 90 * part.column(1).to_numpy() * total["documents"] // total["terms"]
                    search.walk(part.column(0).to_numpy().astype(np.int64), norm, counts, terms[sort], times[sort])
            item, rank = np.nonzero(search.scores)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item.astype(np.int32), search.docs[item, rank], search.scores[item, rank].astype(np.int64))], names=["item", "doc", "score"])

        candidates = vectors.where(F.size("terms") > 0).mapInArrow(best, "item int, doc long, score long")
        order_by = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = candidates.withColumn("rank", F.row_number().over(order_by)).where(F.col("rank") <= k)
        named = spark.createDataFrame(list(enumerate(names)), f"item int, name {dict(items.dtypes)[item_key]}")
        part = ranked.join(F.broadcast(named), "item").select(F.col("name").alias(item_key), "rank", F.col("doc").cast(dict(docs.dtypes)[key]).alias(key), "score")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], f"{item_key} {dict(items.dtypes)[item_key]}, rank int, {key} {dict(docs.dtypes)[key]}, score long")
    return found
