"""Runs of repeated words, against a plain search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm.runs import collapse_runs, find_runs
from tests.llm.rows import ODD, documents, prose


def plain(words):
    spans = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            after = at
            while after < len(words) - q and words[after] == words[after + q]:
                after += 1
            if after - at + q >= max(6, 4 * q):
                spans.setdefault((at, after - at + q), q)
            at = max(after, at + 1)
    return sorted(((start, length, q) for (start, length), q in spans.items()), key=lambda r: (r[0], r[2]))


# Phrases that go on and on, between words of a small vocabulary.
PHRASES = st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 9)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(st.lists(PHRASES, max_size=4))
def test_runs_equal_a_plain_search(texts):
    words = [[x for phrase, times in text for x in phrase * times] for text in texts]
    found = find_runs(np.array([x for w in words for x in w], np.int64), np.array([len(w) for w in words], np.int64))
    assert list(zip(*(x.tolist() for x in found), strict=True)) == [(k, *run) for k, w in enumerate(words) for run in plain(w)]


def test_texts_are_shortened_to_one_period(spark):
    texts = [f"{prose(1, 5)} {'round and ' * 6}stop", "na " * 5, "na " * 6, *ODD, " ".join([prose(2, 3000)] * 5)]
    docs = documents(spark, texts).selectExpr("*", "'x' as runs", "1 as collapsed")
    rows = collapse_runs(docs).orderBy("doc_id").collect()
    assert [len(r.runs) for r in rows] == [1, 0, 1, *[0] * len(ODD), 1]
    assert rows[0].collapsed == f"{prose(1, 5)} round and stop" and tuple(rows[0].runs[0]) == (5, 12, 2)
    assert [r.collapsed for r in rows[1:4]] == ["na na na na na", "na", ""] and rows[-1].collapsed == prose(2, 3000)
    assert collapse_runs(docs.limit(0)).count() == 0
