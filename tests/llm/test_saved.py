"""Tables that operators write on the way."""

import os
from urllib.parse import urlparse

import pytest

from cabflow.llm.common import saved_for_now
from cabflow.llm.toxicity import WordWeights


def test_files_go_with_the_block_also_after_an_error(spark):
    with pytest.raises(ValueError), saved_for_now(spark.range(5), "numbers") as rows:
        assert rows.count() == 5
        files = [urlparse(x).path for x in rows.inputFiles()]
        assert all(map(os.path.exists, files))
        raise ValueError
    assert files and not any(map(os.path.exists, files))


def test_word_weights_stay_few_over_many_words():
    weights = WordWeights({"bad": 1.0})
    assert all(weights[f"w{k}"] == 0 for k in range(120_000))
    assert len(weights) <= 50_000 and weights["bad"] == 1.0
