"""Ranked search, against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from cabflow.llm.search import rank_documents
from tests.llm.rows import ODD, documents


def plain(texts, items, k=10):
    found = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (*texts, *items)]
    docs, wanted = [Counter(x) for x in found[: len(texts)]], [set(x) for x in found[len(texts) :]]
    n, total = sum(bool(d) for d in docs), sum(d.total() for d in docs)
    holding = Counter(t for d in docs for t in d)
    rows = []
    for item, terms in enumerate(wanted):
        scores = []
        for key, doc in enumerate(docs):
            norm = 10 + 90 * doc.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * doc[t] // (1000 * doc[t] + 8 * norm)) for t in terms if doc[t])
            scores.append((-score, key))
        rows += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k]) if score < 0]
    return rows


@pytest.mark.parametrize("cells", [4_000_000, 300])
def test_ranking_equals_plain_scoring(spark, monkeypatch, cells):
    monkeypatch.setattr("cabflow.llm.search.CELLS_PER_BLOCK", cells)
    pick = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["Éa", "ÉA", "x2"]
    shares = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(words):
        return "".join(w.upper() + pick.choice([" ", ", ", "\n", "_"]) for w in pick.choices(vocabulary, shares, k=words))

    texts = [text(pick.choice([1, 5, 30, 200])) for _ in range(700)]
    texts += texts[:90] + [texts[3]] * 80 + ODD
    items = [text(pick.choice([1, 4, 25])) for _ in range(30)] + ["the w3 w3 w4", None, "", "nowhere", "tie", texts[3]]
    docs = documents(spark, texts).selectExpr("*", "1 as score", "2 as rank", "3 as item")
    asked = documents(spark, items).selectExpr("doc_id as item_id", "text", "4 as doc", "5 as terms")
    assert sorted(tuple(r) for r in rank_documents(docs, asked.unionAll(asked)).collect()) == plain(texts, items)
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0
