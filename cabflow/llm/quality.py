"""Judge the quality of documents by weak supervision.

Each rule looks at one property of a text and votes that the text is bad (-1),
good (1), or abstains (0). No rule decides alone. Expectation maximisation over
the counts of vote patterns estimates, without any labels, how often good and
bad documents draw each vote; a document is kept if its votes make it more
likely good than bad.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import saved, words

WINDOW = 5  # words
SYMBOLS = "[#*$%&|<>]"
# Votes that twenty good and twenty bad documents are believed to draw from a rule. They
# steady the estimate on small corpora and hardly count on large ones.
BELIEF = {-1: (0.1, 6.0), 0: (2.0, 4.0), 1: (17.9, 10.0)}


def repeated_words(hashes: str, windows: str) -> Column:
    """Words inside windows that occur more than once in the text.

    ``hashes`` names the column of word hashes, ``windows`` that of the windows' hashes. Only texts with a repeated
    window sort theirs, so equal windows become neighbours; then their places, in order,
    tell how many words they cover.
    """
    def covered(places: Column) -> Column:
        gaps = F.zip_with(F.slice(places, 2, F.size(places)), places, lambda after, at: F.coalesce(F.least(after - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def twice(ordered: Column) -> Column:
        after, before = F.slice(ordered, 2, F.size(ordered)), F.concat(F.array(F.lit(None).cast("struct<w:bigint,at:int>")), ordered)
        marked = F.zip_with(F.zip_with(ordered, after, lambda x, y: F.struct(x["at"].alias("at"), x["w"].alias("w"), F.coalesce(x["w"] == y["w"], F.lit(False)).alias("twin"))), before, lambda x, y: F.struct(x["at"].alias("at"), (x["twin"] | F.coalesce(x["w"] == y["w"], F.lit(False))).alias("twin")))
        return F.array_sort(F.transform(F.filter(marked, lambda x: x["twin"]), lambda x: x["at"]))

    placed = F.array_sort(F.transform(F.col(windows), lambda w, at: F.struct(w.alias("w"), at.alias("at"))))
    # Single-element arrays bind each step's result once.
    result = F.transform(F.transform(F.array(placed), twice), covered)[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), result).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at. A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    window = F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW), lambda k: F.xxhash64(*[F.get("_hashes", k + n) for n in range(WINDOW)]))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words("_hashes", "_windows").cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
                "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
                "n_shouts": F.regexp_count(body, F.lit("!")).cast("long"),
            }
        )
        .drop("_words", "_hashes", "_windows", "_lines")
    )


def graded(share: Column, good: float, bad: float) -> Column:
    """Vote -1 from ``bad`` upwards, 1 up to ``good``, and abstain between them; null abstains."""
    return F.when(share >= bad, -1).when(share <= good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes, from the columns that ``measure`` adds. Texts without words draw abstentions."""
    n, chars = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))
    return {
        "symbols": graded(F.col("n_symbols") / chars, 0.01, 0.05),
        "symbols_per_word": graded(F.col("n_symbols") / n, 0.05, 0.3),
        "repeated_lines": graded(F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)), 0.1, 0.5),
        "repeated_windows": graded(F.col("n_repeat_words") / n, 0.05, 0.2),
        "few_distinct_words": F.when(n >= 30, graded(1 - F.col("n_distinct_words") / n / F.least(F.lit(1.0), 12 / F.sqrt(n)), 0.4, 0.75)).otherwise(0),
        "capitals": graded(F.col("n_capitals") / chars, 0.15, 0.4),
        "shouts": graded(F.col("n_shouts") / n, 0.05, 0.3),
        "word_length": F.when(n >= 10, graded(F.abs(chars / n - 6.5), 3.5, 6.0)).otherwise(0),
    }


@dataclass
class RuleModel:
    """Log odds, good against bad: of a document before any vote, and of each vote of each rule."""

    prior: float
    odds: dict[str, dict[int, float]]

    def log_odds(self) -> Column:
        total = F.lit(self.prior)
        for name, of in self.odds.items():
            vote = F.col(f"vote_{name}")
            total = total + F.when(vote == -1, of[-1]).when(vote == 1, of[1]).otherwise(of[0])
        return total


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], names: list[str], rounds: int = 100) -> RuleModel:
    """Expectation maximisation over (votes, documents) counts, of which there are 3 to the number of rules at most.

    It starts from the belief that documents with a bad vote are bad. A bad vote may never
    speak for a document, nor a good one against it, so the two classes can't change places.
    """
    good = [0.1 if -1 in votes else 0.95 for votes, _ in patterns]
    model = RuleModel(0.0, {})
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        kept = sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        model = RuleModel(math.log((kept + 1) / (total - kept + 1)), {})
        for k, name in enumerate(names):
            share = {v: list(of) for v, of in BELIEF.items()}
            for g, (votes, n) in zip(good, patterns, strict=True):
                share[votes[k]][0] += g * n
                share[votes[k]][1] += (1 - g) * n
            odds = {v: math.log(a / (kept + 20)) - math.log(b / (total - kept + 20)) for v, (a, b) in share.items()}
            model.odds[name] = {-1: min(odds[-1], 0.0), 0: odds[0] if abs(odds[0]) < 1 else math.copysign(1.0, odds[0]), 1: max(odds[1], 0.0)}
        odds = [model.prior + sum(model.odds[name][v] for name, v in zip(names, votes, strict=True)) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]
    return model


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measures, votes, ``quality`` (probability of being good) and ``kept`` of each document.

    Other columns except the text pass through, unless they have the name of a measure. ``base_failed`` marks texts of under
    10 words, or with over a fifth of their words in repeated windows; they are never kept.
    An empty table gives an empty result.
    """
    names = list(rules())
    measured = saved(measure(docs, text).drop(text).withColumns({f"vote_{name}": vote for name, vote in rules().items()}), "quality-votes")
    votes = [f"vote_{name}" for name in names]
    patterns = [(tuple(r[v] for v in votes), r["count"]) for r in measured.groupBy(*votes).count().collect()]
    model = estimate_rules(sorted(patterns), names)
    return (
        measured.withColumn("quality", 1 / (1 + F.exp(-model.log_odds())))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )
