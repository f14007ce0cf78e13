"""Find toxic documents and the sentences that make them so.

Labels exist for whole documents only. Multiple-instance learning trains a
scorer of sentences from them: a document is toxic if at least one of its
sentences is, so the probabilities of its sentences combine by noisy-or.
The same scorer then points at the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import saved

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5)  # beginnings of words count as features too, for inflected forms


def features(word: str) -> list[str]:
    """A lower-case word and its stems, marked with a trailing hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) >= n)]


class WordWeights(dict):
    """The total weight of each word seen so far; forgets all of them when there are too many."""

    def __init__(self, weights: dict[str, float], most: int = 50_000) -> None:
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = total = sum(self.weights.get(x, 0.0) for x in features(word))
        return total


@dataclass
class ToxicityModel:
    weights: dict[str, float]  # of each feature that was learnt; all others weigh nothing
    bias: float
    leak: float  # probability of a toxic document without a sentence to show for it

    def suspects(self, text: str) -> list[tuple[int, int, float]]:
        """(begin, end, probability) of each sentence that holds a learnt feature."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a few capitals have longer lower-case forms, which would move the places
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        weigh = self.known.__getitem__
        telling = {word for word in set(WORD.findall(lowered)) if weigh(word)}
        found = []
        for part in SENTENCE.finditer(lowered) if telling else ():
            if words := [word for word in WORD.findall(part.group()) if word in telling]:
                total = self.bias + sum(map(weigh, words))
                found.append((*part.span(), 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))))
        return found

    def __post_init__(self) -> None:
        self.known = WordWeights(self.weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 8000, most_features: int = 2000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, half of them toxic if there are enough.

    The model weighs at most ``most_features`` word features: of those at least four times as frequent in toxic documents,
    the ones that tell most. The limit bounds the model, not the texts that it scores.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic; ``usable`` is a
    condition on doc_id. Labels other than 0 and 1 are left out, and so are null texts.
    With no toxic or no clean document, every text scores the leak.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = reduce(DataFrame.unionAll, [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for kind in (0, 1)])
    picked = saved(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id"), "toxicity-sample")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for body, toxic in zip(batch["text"], batch["toxic"], strict=True):
                for feature in {"", *chain.from_iterable(map(features, set(WORD.findall(body.lower()))))}:
                    counts.setdefault(feature, [0, 0])[toxic] += 1
            yield pd.DataFrame({"feature": list(counts), "good": [x[0] for x in counts.values()], "bad": [x[1] for x in counts.values()]})

    counts = picked.mapInPandas(found, "feature string, good long, bad long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).cache()
    totals = counts.where("feature = ''").first()
    if not totals or not totals["bad"] or not totals["good"]:
        return ToxicityModel({}, -9.0, 0.01)
    bad_rate, good_rate = (F.col("bad") + 0.1) / totals["bad"], (F.col("good") + 0.1) / totals["good"]
    chosen = counts.where((F.col("feature") != "") & (F.col("bad") >= 3) & (bad_rate > 4 * good_rate)).orderBy(F.desc(F.col("bad") * F.log(bad_rate / good_rate)), "feature").limit(most_features)
    names = [r["feature"] for r in chosen.select("feature").collect()]
    index = {name: k for k, name in enumerate(names)}

    def instances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, toxic, k, index[x])
                for doc, body, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"], strict=True)
                for k, part in enumerate(SENTENCE.findall(body.lower()))
                for word in WORD.findall(part)
                for x in features(word)
                if x in index
            ]
            yield pd.DataFrame(rows, columns=["doc", "toxic", "sentence", "feature"])

    table = picked.mapInPandas(instances, "doc long, toxic int, sentence int, feature int").toPandas().sort_values(["doc", "sentence", "feature"])
    counts.unpersist()
    return train(names, table)


def train(names: list[str], table: pd.DataFrame, rounds: int = 400, rate: float = 0.1, decay: float = 1e-3) -> ToxicityModel:
    """Fit the weights of ``names`` by gradient ascent on the documents' likelihood.

    ``table`` has a row for each feature found in a sentence (doc, toxic, sentence, feature).
    """
    leak = 0.01
    if table.empty:
        return ToxicityModel({}, -9.0, leak)
    sentence = table.groupby(["doc", "sentence"], sort=True).ngroup().to_numpy()
    per_sentence = table.drop_duplicates(["doc", "sentence"])
    doc = per_sentence.groupby("doc", sort=True).ngroup().to_numpy()
    toxic = per_sentence.drop_duplicates("doc")["toxic"].to_numpy(float)
    feature = table["feature"].to_numpy()
    weights = np.zeros(len(names) + 1)  # the last is the bias
    weights[-1] = -1.0
    speed, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        chance = 1 / (1 + np.exp(-np.clip(weights[-1] + np.bincount(sentence, weights[feature], len(doc)), -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(toxic))) * (1 - leak)
        # The derivative of a document's log likelihood by each sentence's total.
        pull = np.where(toxic[doc] > 0, clean[doc] / np.maximum(1 - clean[doc], 1e-9), -1.0) * chance
        slope = np.append(np.bincount(feature, pull[sentence], len(names)), pull.sum()) / len(toxic) - decay * np.append(weights[:-1], 0) / len(names)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights += rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights[:-1], strict=True) if abs(w) > 0.05}, float(weights[-1]), leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and ``toxic_sentences`` to documents.

    ``toxic_sentences`` lists begin, end (code points) and probability of each
    sentence of probability 0.5 or more. Null and empty texts have no sentence and score the
    leak. Columns of the two names are replaced, others pass through. Every row is scored in full and
    by its text alone, so repeated rows have repeated scores.
    """
    @F.pandas_udf("score double, sentences array<struct<begin: int, end: int, probability: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [model.suspects(body) if body else [] for body in texts]
        scores = [1 - (1 - model.leak) * float(np.prod([1 - p for _, _, p in spans])) for spans in found]
        return pd.DataFrame({"score": scores, "sentences": [[dict(zip(("begin", "end", "probability"), x, strict=True)) for x in spans if x[2] >= 0.5] for spans in found]})

    return docs.withColumn("_judged", judge(F.col(text))).withColumns({"toxic_score": F.col("_judged.score"), "toxic_sentences": F.col("_judged.sentences")}).drop("_judged")
