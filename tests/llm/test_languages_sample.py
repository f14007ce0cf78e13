"""The sample that languages are learnt from, and the best path through a text."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from cabflow.llm.languages import best_paths, fit_languages, label_languages
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_copies_of_a_text_take_one_place_of_the_sample(spark):
    rows = [(k, prose(k, 30), "aa", None, None) for k in range(8)]
    once = spark.createDataFrame(rows, SCHEMA)
    copied = spark.createDataFrame(rows * 10, SCHEMA)
    models = [fit_languages(docs, F.lit(True), sample_rows=4) for docs in (once, copied)]
    assert all(np.array_equal(a, b) for a, b in zip(*(vars(m).values() for m in models), strict=True))


def test_without_labels_no_language_is_known(spark):
    docs = documents(spark, [prose(1, 9), *ODD])
    model = fit_languages(docs, F.lit(True))
    assert {(r.lang_pred, r.score, len(r.spans)) for r in label_languages(docs, model).collect()} == {("und", 0.0, 0)}
    assert label_languages(docs.limit(0), fit_languages(docs.limit(0), F.lit(True))).count() == 0


def test_best_paths_equal_trying_all_paths():
    scores = np.random.default_rng(7).normal(0, 2, (40, 3)).astype(np.float32)
    words = np.array([5, 0, 1, 6, 4, 7, 2, 7, 3, 5])
    found, begin = best_paths(scores, words, 1.5), 0
    for count in words:
        part = scores[begin : begin + count]

        def total(path, part=part):
            return sum(part[k, s] for k, s in enumerate(path)) - 1.5 * sum(a != b for a, b in itertools.pairwise(path))

        assert not count or tuple(found[begin : begin + count]) == max(itertools.product(range(3), repeat=int(count)), key=total)
        begin += count
