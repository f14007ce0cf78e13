"""Near duplicates by sketches, against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from cabflow.llm.sketches import PER_GROUP, REGISTERS, likeness_slope, merged, near_duplicates, sketch
from tests.llm.rows import ODD, documents, prose


def plain(texts, percent=85):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("words", [500_000, 3_000])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, words):
    monkeypatch.setattr("cabflow.llm.sketches.WORDS_PER_BLOCK", words)
    pick = random.Random(3)
    bases = [prose(k, 90) for k in range(6)]
    texts = [*bases, bases[0].upper(), bases[1].replace(" ", "\n  ")]
    for _ in range(160):  # many of these are linked only through others, or not at all
        words = pick.choice(bases).split()
        for _ in range(pick.randrange(6)):
            words[pick.randrange(len(words))] = prose(pick.randrange(10**6), 1)
        texts.append(" ".join(words))
    texts += [*ODD, "a b", "B a", "A  B", "a b c", prose(77, 30_000), prose(77, 30_001)]
    docs = documents(spark, texts).selectExpr("*", "1 as size", "2 as node", "3 as key")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == plain(texts)
    assert near_duplicates(docs.limit(0)).count() == 0
    assert [r.component_id for r in near_duplicates(documents(spark, bases)).orderBy("doc_id").collect()] == list(range(6))


def test_estimates_and_unions_of_sketches():
    members = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    parts = [members[:2000], members[1000:], members]
    first, second, union = sketch(np.concatenate(parts), np.array([2000, 2000, 3000]))
    assert np.array_equal(merged(first, second), union) and len(union) == REGISTERS and REGISTERS % PER_GROUP == 0
    slopes = [likeness_slope(first[None], second[None], np.array([2000.0]), np.array([2000.0]), at)[0] for at in (0.15, 0.5)]
    assert slopes[0] > 0 > slopes[1]  # a third is common
