"""Fingerprint documents with Merkle trees over their phrases, paragraphs and sections.

A phrase is a few words, a paragraph a line, a section a run of paragraphs, and
the root the whole text. Phrases and sections end where the wording says so, so
an edit changes only those around it. Each node's digest covers the digests below it: equal roots mean equal
texts, and where two roots differ, following the differing branches leads to the
edited paragraphs. The share of phrases in common tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Four to sixteen words, up to the first that ends in punctuation or has five letters; words of over twenty letters count as several.
WORD = r"\s*+\S{1,20}+"
PHRASE = rf"(?:{WORD}){{4,16}}?(?<=[.,;:!?|]|\s\S{{5}})(?!\S)|(?:{WORD}){{1,16}}|\s++"
SECTION_ENDS_BELOW = "2"  # a paragraph whose digest begins with 0 or 1 ends a section: one in eight
COUNT_BITS = 5
ROWS_PER_RANGE = 4000
MOST_RANGES = 1 << 16
FAN_OUT = 256


def phrase_marks(digests: Column) -> Column:
    """32-bit marks without repeats that stand for the phrases and their numbers.

    The last bits are a level: a phrase has a mark of level 0 for its first occurrence, of 1 for the second,
    of 2 for the third and fourth, of 3 for the fifth to eighth, and so on.
    """
    def levelled(mark: Column, place: Column) -> Column:
        level = F.when(~F.get("_marks", place - 1).eqNullSafe(mark), 0)
        for k in range(1, 31):
            level = level.when(~F.get("_marks", place - (1 << k)).eqNullSafe(mark), k)
        return mark.bitwiseOR(level.otherwise(31))

    return F.array_distinct(F.transform(digests, levelled))


def with_tree(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: struct(root, sections, paragraphs, phrases) of a text column.

    Digests are SHA-256 in hexadecimal. Sections are structs of begin, end (paragraphs from 0, end excluded) and digest; phrases are marks as in ``phrase_marks``.
    Null counts as an empty text, which has one empty paragraph and no phrase.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    leaves = F.transform(F.split(body, "\n"), lambda line: F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda phrase: F.sha2(phrase, 256)))
    marks = F.sort_array(F.transform(F.flatten("_leaves"), lambda digest: F.shiftleft(F.hash(digest), COUNT_BITS)))
    ends = F.filter(F.sequence(F.lit(1), F.size("_paragraphs")), lambda k: (F.get("_paragraphs", k - 1) < SECTION_ENDS_BELOW) | (k == F.size("_paragraphs")))

    def section(end: Column, place: Column) -> Column:
        begin = F.coalesce(F.get("_ends", place - 1), F.lit(0))
        return F.struct(begin.alias("begin"), end.alias("end"), F.sha2(F.array_join(F.slice("_paragraphs", begin + 1, end - begin), ""), 256).alias("digest"))

    return (
        docs.withColumn("_leaves", leaves)
        .withColumns({"_marks": marks, "_paragraphs": F.transform("_leaves", lambda line: F.sha2(F.array_join(line, ""), 256))})
        .withColumn("_ends", ends)
        .withColumn("_sections", F.transform("_ends", section))
        .withColumn(name, F.struct(F.sha2(F.array_join("_sections.digest", ""), 256).alias("root"), F.col("_sections").alias("sections"), F.col("_paragraphs").alias("paragraphs"), phrase_marks(F.col("_marks")).alias("phrases")))
        .drop("_leaves", "_marks", "_paragraphs", "_ends", "_sections")
    )


def likeness(root: Column, phrases: Column, other_root: Column, other_phrases: Column) -> Column:
    """1 for equal roots, else the share of phrases in common (0 to 1), twice the common ones over all. A phrase counts as often as it occurs, rounded up to a power of two."""
    def number(marks: Column) -> Column:
        level = lambda mark: mark.bitwiseAND((1 << COUNT_BITS) - 1)
        return F.aggregate(marks, F.lit(0.0), lambda total, mark: total + F.when(level(mark) == 0, 1.0).otherwise(F.pow(F.lit(2.0), level(mark) - 1)))

    both = number(phrases) + number(other_phrases)
    return F.when(root == other_root, 1.0).when(both == 0, 0.0).otherwise(2.0 * number(F.array_intersect(phrases, other_phrases)) / both)


def differences(tree: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``tree`` that the other text doesn't have, looked for only in sections that differ."""
    changed = F.filter(tree["sections"], lambda s: ~F.array_contains(other["sections"]["digest"], s["digest"]))
    inside = lambda s: F.filter(F.sequence(s["begin"], s["end"] - 1), lambda k: ~F.array_contains(other["paragraphs"], F.get(tree["paragraphs"], k)))
    return F.when(tree["root"] == other["root"], F.array().cast("array<int>")).otherwise(F.flatten(F.transform(changed, inside)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller key; the smallest key's next is the largest.

    Keys are whole numbers without repeats or nulls. Rows are dealt into ranges of
    keys, each small enough for one task to sort. The largest row of each range
    also visits the range above, whose last row it follows.
    """
    count, largest = docs.agg(F.count(key), F.max(key)).first()
    ranges = max(1, min(MOST_RANGES, -(-count // ROWS_PER_RANGE)))
    steps = [k / ranges for k in range(1, ranges)]
    inner = docs.agg(F.percentile_approx(key, steps, max(10_000, 10 * ranges))).first()[0] if steps else []
    tops = sorted({*inner, largest or 0})  # the largest key of each range
    whole, coarse = (F.split(F.lit(",".join(map(str, x))), ",").cast("array<bigint>") for x in (tops, tops[FAN_OUT - 1 :: FAN_OUT] or tops[-1:]))
    block = F.least(F.size(F.filter(coarse, lambda top: top < F.col(key))), F.lit((len(tops) - 1) // FAN_OUT)) * FAN_OUT
    place = F.size(F.filter(F.slice(whole, F.col("_block") + 1, FAN_OUT), lambda top: top < F.col(key))) + F.col("_block")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("visits"))
    guest = F.struct(((F.col("_range") + 1) % len(tops)).alias("range"), F.lit(True).alias("visits"))
    dealt = (
        docs.withColumn("_block", block)
        .withColumn("_range", place)
        .withColumn("_to", F.explode(F.when(F.element_at(whole, F.col("_range") + 1) == F.col(key), F.array(own, guest)).otherwise(F.array(own))))
        .withColumns({"_range": F.col("_to.range"), "_visits": F.col("_to.visits")})
        .drop("_to", "_block")
    )
    order = Window.partitionBy("_range").orderBy("_visits", F.desc(key))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where(~F.col("_visits")).drop("_range", "_visits")


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the next document's, and the text with its last third replaced from the next.

    ``docs`` has doc_id (unique) and text; other columns are ignored. The edited text
    ends with the first characters of the next document in descending order of
    doc_id, as many as were cut off, or all it has. Null texts count as empty. A table of one row is
    its own next document, and an empty table gives an empty result.
    """
    own = with_tree(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "tree")
    flat = own.select("doc_id", "text", F.length("text").alias("n_chars"), F.col("tree.root").alias("root"), F.col("tree.phrases").alias("phrases"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    paired = with_next(flat, "doc_id", ["text", "root", "phrases"])
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next_text", F.lit(1), cut)))
    return with_tree(edited.drop("text", "next_text"), "edited", "edited_tree")
