"""Find passages that repeat themselves, such as a phrase that goes on and on.

A run is a stretch of words with a period: words that far apart are equal. Each
text is compressed to a grammar by Re-Pair: the frequent pairs of neighbouring
symbols become new symbols, in rounds, until one symbol is left of each text. A run
lies across the boundary of the smallest symbol that spans it, so it is enough to look, once for each
distinct symbol, for runs across the boundary between its two halves. They hold wherever the symbol
stands. Pieces of runs that symbols cut off are dropped in favour of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabflow.llm.wordhash import BASE, counted, mixed, powers, steps_of

REPEATS = 4  # a run is at least so many periods long
SHORTEST = 6  # and at least so many words
CANDIDATES_PER_STEP = 1_000_000
RUN_FIELDS = ("start", "length", "period")


class Stretches:
    """Compare stretches of a sequence of whole numbers by 64-bit hashes."""

    def __init__(self, ids: np.ndarray) -> None:
        self.up = powers(BASE, len(ids) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(mixed(ids.astype(np.uint64) + np.uint64(1)) * self.up[:-1], dtype=np.uint64))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` numbers from ``at`` equal those ``shift`` further on."""
        own = self.sums[at + length] - self.sums[at]
        return own * self.up[shift] == self.sums[at + shift + length] - self.sums[at + shift]

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many numbers after ``at`` (before it, if ``back``) equal those ``shift`` further on, up to ``most``."""
        known, bound = np.zeros(len(at), np.int64), most.astype(np.int64)
        while (known < bound).any():
            half = (known + bound + 1) // 2
            same = self.equal(at - half if back else at, shift, half)
            known, bound = np.where(same, half, known), np.where(same, bound, half - 1)
        return known


def runs_across(begin: np.ndarray, middle: np.ndarray, end: np.ndarray, pair: np.ndarray, stretches: Stretches) -> tuple[np.ndarray, ...]:
    """Runs within [begin, end) that hold the words on both sides of ``middle``: which range, start, end and period.

    ``pair`` numbers each word together with the next. A run holds two periods before its middle or two after
    it, so the pair at the middle occurs again one period away on that side.
    """
    found = [np.zeros((4, 0), np.int64)]
    for side, room in ((-1, middle - begin), (1, end - middle)):
        periods = np.minimum(room // 2, (end - begin) // REPEATS)
        for first, last in steps_of(periods, CANDIDATES_PER_STEP):
            which = first + np.repeat(np.arange(last - first), periods[first:last])
            period = counted(periods[first:last]) + 1
            likely = pair[middle[which] - 1] == pair[middle[which] - 1 + side * period]
            which, period = which[likely], period[likely]
            at = middle[which] - 2 * period if side < 0 else middle[which] - 1
            square = stretches.equal(at, period, period + 1)
            which, period, at = which[square], period[square], at[square]
            start = at - stretches.reach(at, period, at - begin[which], back=True)
            after = at + period + 1
            stop = after + stretches.reach(after, period, end[which] - period - after, back=False) + period
            long = stop - start >= np.maximum(SHORTEST, REPEATS * period)
            found.append(np.stack([which, start, stop, period])[:, long])
    which, start, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, stop, start, which))
    which, start, stop, period = (x[order] for x in (which, start, stop, period))
    fresh = np.ones(len(which), bool)  # of the periods of one stretch, the smallest
    fresh[1:] = (np.diff(which) != 0) | (np.diff(start) != 0) | (np.diff(stop) != 0)
    return which[fresh], start[fresh], stop[fresh], period[fresh]


def chosen_pairs(rank: np.ndarray) -> np.ndarray:
    """Places whose pair ranks above the pairs that overlap it; of equal neighbours, every second one."""
    opens = np.flatnonzero(np.diff(rank, prepend=np.uint64(0)) != 0) if len(rank) else np.zeros(0, np.int64)
    if len(rank) and (not len(opens) or opens[0] != 0):
        opens = np.append(0, opens)
    level = np.append(np.append(np.uint64(0), rank[opens]), np.uint64(0))
    top = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    length = np.diff(opens, append=len(rank))
    return np.flatnonzero(np.repeat(top, length) & (counted(length) % 2 == 0))


def find_runs(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of many texts: text, start (from the text's first word), length and period, in this order.

    ``ids`` numbers the words of all texts, one after the other; ``lengths`` counts each text's words.
    """
    ends = np.cumsum(lengths)
    symbol, at, size = ids.astype(np.int64), np.arange(len(ids)), np.ones(len(ids), np.int64)
    last = np.zeros(len(ids), bool)
    last[ends[lengths > 0] - 1] = True
    stretches, words_paired = Stretches(ids), None
    found = [np.zeros((3, 0), np.int64)]
    while not last.all():
        place = np.flatnonzero(~last)
        coded = pa.array((symbol[place] << 32) | symbol[place + 1]).dictionary_encode()
        pair = np.full(len(symbol), -1)
        pair[place] = coded.indices.to_numpy()
        if words_paired is None:
            words_paired = pair
        # Pairs rank by the order of magnitude of their number, so that few rounds are needed.
        often = np.frexp(np.bincount(pair[place]))[1].astype(np.uint64)
        rank = np.zeros(len(symbol), np.uint64)
        rank[place] = ((often << np.uint64(56)) | (mixed(coded.dictionary.to_numpy().view(np.uint64)) >> np.uint64(8)))[pair[place]]
        left = chosen_pairs(rank)
        kinds, example, kind = np.unique(pair[left], return_index=True, return_inverse=True)
        begin = at[left[example]]
        middle = begin + size[left[example]]
        end = middle + size[left[example] + 1]
        which, start, stop, period = runs_across(begin, middle, end, words_paired, stretches)
        if len(which):
            many = np.bincount(which, minlength=len(kinds))
            holders = np.flatnonzero(many[kind])
            number = many[kind[holders]]
            run = np.repeat((np.cumsum(many) - many)[kind[holders]], number) + counted(number)
            moved = np.repeat(at[left[holders]], number) - begin[which[run]]
            found.append(np.stack([start[run] + moved, stop[run] + moved, period[run]]))
        symbol[left] = symbol.max() + 1 + kind
        size[left] += size[left + 1]
        last[left] = last[left + 1]
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        symbol, at, size, last = symbol[stays], at[stays], size[stays], last[stays]

    start, stop, period = np.concatenate(found, axis=1)
    text = np.searchsorted(ends, start, "right")
    order = np.lexsort((-stop, start, period, text))
    text, start, stop, period = (x[order] for x in (text, start, stop, period))
    group = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(period, prepend=0) != 0))
    reached = np.maximum.accumulate(group * (len(ids) + 1) + stop) if len(group) else group
    whole = np.ones(len(group), bool)
    whole[1:] = (group * (len(ids) + 1) + stop)[1:] > reached[:-1]
    text, start, stop, period = (x[whole] for x in (text, start, stop, period))
    order = np.lexsort((period, start, text))
    text, start, stop, period = (x[order] for x in (text, start, stop, period))
    return text, start - (ends - lengths)[text], stop - start, period


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find the runs of every text, and shorten each to its first period.

    Returns ``key``, ``n_words``, ``runs`` (arrays of start, length and period, in words from 0, by start, then period) and ``collapsed``: the
    words that aren't in a run after its first period, joined by single spaces. A run has the smallest
    period of its words, is at least REPEATS periods and SHORTEST words long, and can't be extended. Each row is treated by itself and
    in full; null texts, and those without words, have no runs and collapse to an empty text.
    """
    kind = dict(docs.dtypes)[key]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in steps_of(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)):
                part = batch.slice(begin, end - begin)
                lists = pc.ascii_split_whitespace(pc.fill_null(part.column(1).cast(pa.string()), ""))
                flat, owner = lists.flatten(), pc.list_parent_indices(lists)
                worded = pc.greater(pc.binary_length(flat), 0)
                flat, owner = flat.filter(worded), owner.filter(worded).to_numpy()
                lengths = np.bincount(owner, minlength=len(part))
                row, start, length, period = find_runs(flat.dictionary_encode().indices.to_numpy(), lengths)
                first = (np.cumsum(lengths) - lengths)[row] + start
                depth = np.zeros(len(flat) + 1, np.int64)
                np.add.at(depth, first + period, 1)
                np.add.at(depth, first + length, -1)
                kept = np.cumsum(depth[:-1]) == 0
                words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(part)))).astype(np.int32)), flat.filter(pa.array(kept)))
                runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (start, length, period)], RUN_FIELDS)
                offsets = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), runs), pc.binary_join(words, " ")],
                    names=[key, "n_words", "runs", "collapsed"],
                )

    return docs.select(key, text).mapInArrow(shorten, f"{key} {kind}, n_words int, runs array<struct<start: int, length: int, period: int>>, collapsed string")
