"""Small made-up documents that the corpus tests share."""

import random


def prose(seed: int, words: int) -> str:
    """Made-up words; texts of different seeds share hardly any five words in a row."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9))) for _ in range(words))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(k, t, None, source, None) for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one two three four", "Straße İstanbul 👍🏽 _x_ a² b", "é́   ▁ ▁▁", "x" * 3000, "tie tie tie", "tie tie tie"]
