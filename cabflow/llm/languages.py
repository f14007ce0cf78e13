"""Tell the languages of a text apart, word by word.

The Unicode script of a word narrows the languages that can hold it. For each
of these, the word scores the log likelihood of its letters, each given the two
before it. A Viterbi pass over the words then finds the most likely sequence of
languages, where every change of language costs a penalty, so that stray words
follow their surroundings and longer foreign passages get a language of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import saved

# First code points of Unicode script ranges, in order, with each range's script.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPT_RANGES})
RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES], np.uint32)
RANGE_SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPT_RANGES])

TABLE_BITS = 17  # letters in threes are hashed into so many bits
WRONG_SCRIPT = -1000.0
BATCH_CHARS = 2_000_000
SAMPLE_TASKS = 8  # each counts letters in a table of its own
LETTER = np.array([chr(c).isalpha() for c in range(0x30000)])


@dataclass
class Letters:
    """The letters of many texts in one row, each word after a 0 that parts it from the last."""

    triples: np.ndarray  # per letter: hash of it and the two characters before it
    starts: np.ndarray  # per word: place of its first letter in triples
    script: np.ndarray  # per word
    words: np.ndarray  # per text: number of words


def letters(texts: pa.Array) -> Letters:
    """Find the words, which are runs of letters, and hash their letters in threes."""
    lowered = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    joined = "\n".join(lowered.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(LETTER[np.minimum(codes, len(LETTER) - 1)], codes, 0).astype(np.uint32)
    ends = np.cumsum(np.array(pc.utf8_length(lowered), np.int64) + 1)
    before = np.concatenate([[0], codes[:-1]]).astype(np.uint32)[: len(codes)]
    second = np.where(before > 0, np.concatenate([[0, 0], codes[:-2]])[: len(codes)], 0).astype(np.uint32)
    inside = codes > 0
    hashed = ((codes * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (second * np.uint32(0xC2B2AE3D))) >> np.uint32(32 - TABLE_BITS)
    first = np.flatnonzero(inside & (before == 0))
    place = np.cumsum(inside) - 1
    until = np.searchsorted(first, ends)
    script = RANGE_SCRIPT[np.searchsorted(RANGE_STARTS, codes[first], "right") - 1]
    return Letters(hashed[inside], place[first], script, np.diff(until, prepend=0))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [hashed triple, language]: log probabilities
    scripts: np.ndarray  # [script, language]: 0, or WRONG_SCRIPT where the language doesn't use the script

    def word_scores(self, text: Letters) -> np.ndarray:
        if not len(text.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.weights[text.triples], text.starts, axis=0) + self.scripts[text.script]


def best_paths(scores: np.ndarray, words: np.ndarray, switch_penalty: float) -> np.ndarray:
    """The language of each word on the best path through its text.

    ``scores`` has a row for each word and a column for each language; ``words``
    counts the words of each text. All texts advance together, word by word.
    """
    order = np.argsort(-words, kind="stable")
    begin = (np.cumsum(words) - words)[order]
    active = np.searchsorted(-words[order], -np.arange(1, words.max(initial=0) + 1), "right")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    total = np.zeros((len(words), scores.shape[1]), np.float32)
    for step, count in enumerate(active):
        now, held = begin[:count] + step, total[:count]
        best = held.argmax(1)
        switched = held[np.arange(count), best] - switch_penalty
        stays = held >= switched[:, None]
        came_from[now] = np.where(stays, own, best[:, None])
        held[:] = np.where(stays, held, switched[:, None]) + scores[now]
    path = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        now = begin[:count] + step
        path[now] = state[:count]
        state[:count] = came_from[now, state[:count]]
    return path


def fit_languages(docs: DataFrame, usable: Column, sample_rows: int = 4000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit letter statistics on at most ``sample_rows`` usable documents of known language.

    The sample takes the same number of different texts of each language, those with
    the smallest hash, so it depends neither on the order of rows nor on copies.
    Without a usable document that has a language and a text, the model knows no language.
    """
    known = docs.where(usable & F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("place"))
    places = saved(known.select("lang", "place").distinct(), "language-places")
    languages = sorted(r["lang"] for r in places.select("lang").distinct().collect())
    each = max(1, sample_rows // max(1, len(languages)))
    first = places.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place"))).where(F.col("rank") <= each)
    last = first.groupBy("lang").agg(F.max("place").alias("last"))  # a row for each language
    drawn = known.join(F.broadcast(last), "lang").where("place <= last").dropDuplicates(["lang", "place"])
    sample = saved(drawn.select("lang", "text"), "language-sample").coalesce(SAMPLE_TASKS)
    counts = np.zeros((1 << TABLE_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in batch.to_pandas().groupby("lang"):
                found = letters(pa.array(rows["text"]))
                for kind, values in (("triple", found.triples), ("script", found.script)):
                    keys, n = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({"lang": language, "kind": kind, "key": keys.astype("int64"), "n": n.astype("int64")}), preserve_index=False)

    found = sample.mapInArrow(count, "lang string, kind string, key long, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas()
    for (language, kind), part in found.groupby(["lang", "kind"]):
        (counts if kind == "triple" else scripts)[part["key"], languages.index(language)] = part["n"]
    smooth = counts + 0.1
    used = scripts > 0.02 * np.maximum(scripts.sum(0), 1)
    used |= ~used.any(1, keepdims=True)  # a script that no language uses rules none out
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32), np.where(used, 0, WRONG_SCRIPT).astype(np.float32))


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The main language of each text and its spans of one language.

    Returns ``key``, ``lang_pred``, ``score`` (the share of letters in words of
    that language, 0 to 1) and ``spans``: arrays of (language, number of words), in
    the order of the text. A null text, or one without a letter, is ``und`` with
    score 0 and no spans; so is every text if the model knows no language. Ties go to the language whose name sorts first.
    Each row is labelled by itself and in full; repeated rows give repeated results.
    """
    languages = np.array(model.languages, object)
    kind = dict(docs.dtypes)[key]
    spans = "array<struct<lang: string, words: int>>"
    if not len(languages):
        return docs.select(key, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique([0, *np.searchsorted(size, np.arange(BATCH_CHARS, size[-1] if len(size) else 0, BATCH_CHARS)), batch.num_rows])
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(begin, end - begin)
                found = letters(part.column(1))
                path = best_paths(model.word_scores(found), found.words, switch_penalty)
                text_of = np.repeat(np.arange(len(found.words)), found.words)
                length = np.diff(found.starts, append=len(found.triples))
                share = np.bincount(text_of * len(languages) + path, length, len(found.words) * len(languages)).reshape(-1, len(languages))
                total = share.sum(1)
                opens = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
                offsets = np.searchsorted(text_of[opens], np.arange(len(found.words) + 1)).astype(np.int32)
                span = pa.StructArray.from_arrays([pa.array(languages[path[opens]], pa.string()), pa.array(np.diff(opens, append=len(path)).astype(np.int32))], ["lang", "words"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.where(total > 0, languages[share.argmax(1)], "und"), pa.string()), pa.array(share.max(1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(offsets), span)],
                    names=[key, "lang_pred", "score", "spans"],
                )

    return docs.select(key, text).mapInArrow(label, f"{key} {kind}, lang_pred string, score double, spans {spans}")
