"""Operators that relate documents to each other, against brute force on small rows."""

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabflow.llm.components import components
from cabflow.llm.fingerprints import differences, fingerprint_with_edits, likeness, with_next, with_tree
from cabflow.llm.mixing import mix_sources
from cabflow.llm.passages import DESCRIBED, alike_wordings, described, repeated_passages, without_passages
from cabflow.llm.similar import similar_documents
from cabflow.llm.warc import read_archives, write_archives
from tests.llm.rows import ODD, SCHEMA, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (100, 101)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 140)}


def test_similar_documents_equal_brute_force(spark):
    base = [prose(k, 120) for k in range(12)]
    texts = base + [edited(base[0], 5 * k) for k in range(8)] + [edited(base[1], 10, 40, 70, 100), base[2], base[2], edited(base[2], 3)] + ODD
    sets = [shingles(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    rows = similar_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in rows] == [len(x) for x in links]
    assert all(rows[i].group_id == rows[j].group_id for i, x in enumerate(links) for j in x)
    assert len({r.group_id for r in rows}) == len(texts) - 8 - 3 - 1
    assert similar_documents(documents(spark, texts).limit(0)).count() == 0


def test_repeated_passages_are_found_anywhere_and_cut(spark):
    shared = prose(99, 55)
    texts = [f"{prose(1, 70)} {shared} {prose(2, 33)}", f"{prose(3, 11)}\n{shared} {prose(4, 90)}", prose(5, 200), f"{prose(6, 40)} {prose(99, 15)}", *ODD]
    docs = documents(spark, texts)
    found = repeated_passages(docs)
    rows = found.collect()
    assert [(r.doc_id, r.first_doc_ids) for r in rows] == [(1, [0])]
    (span,) = rows[0].passages
    assert 11 <= span.begin < span.end <= 66 and span.end - span.begin >= 20
    after = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert [after[k] for k in range(len(texts)) if k != 1] == [t for k, t in enumerate(texts) if k != 1]
    assert len(after[1].split()) == 156 - (span.end - span.begin)


def test_repeats_are_cut_from_their_first_to_their_last_word(spark):
    shared = [prose(200 + k, 51) for k in range(20)]
    longer = [prose(300 + k, 20) for k in range(20)]
    texts = [f"{prose(400 + k, 40)} {s} {prose(500 + k, 40)}" for k, s in enumerate(shared)]
    texts += [f"{prose(600 + k, 35)} {s} {longer[k]} {prose(700 + k, 35)}" for k, s in enumerate(shared)]
    # These go on as the second document with their passage does, not as the first one.
    texts += [f"{prose(800 + k, 30)} {s} {longer[k]} {prose(900 + k, 30)}" for k, s in enumerate(shared)]
    rows = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(20, 60))
    for k, ((begin, end),) in rows.items():
        first, last = (35, 86) if k < 40 else (30, 101)
        # A paragraph that differs in its first or last word only is alike, and goes whole.
        assert first - 1 <= begin <= first and last <= end <= last + 1


def test_all_alike_paragraphs_of_a_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr("cabflow.llm.passages.WORDINGS_PER_BLOCK", 3)
    wordings = [prose(k // 2, 19).split() + [f"end{k}"] for k in range(40)]
    docs = documents(spark, [" ".join(w) for w in wordings]).withColumn("wanted", F.array(F.struct(F.lit(0).alias("word"))))
    found = docs.select("doc_id", "text", "wanted").mapInArrow(described, DESCRIBED)
    met = found.select(F.col("doc_id").alias("wording"), "words", F.array(F.lit(0).cast("long")).alias("keys"))
    assert {tuple(sorted(r)) for r in alike_wordings(met, 0.8).collect()} == {(k, k + 1) for k in range(0, 40, 2)}


def test_new_words_between_two_repeats_stay(spark):
    first, second = prose(1, 60), prose(2, 60)
    texts = [f"{first} {prose(3, 4)} {second}", f"{prose(4, 9)} {first} five words of its own {second}", f"{first} {second}"]
    docs = documents(spark, texts).selectExpr("*", "1 as _doc", "2 as _passages", "3 as passages", "4 as row")
    found = repeated_passages(docs)
    after = {r.doc_id: r.text.split() for r in without_passages(docs, found).collect()}
    assert after == {0: texts[0].split(), 1: [*prose(4, 9).split(), *"five words of its own".split()], 2: []}
    assert without_passages(docs, found).columns == docs.columns
    assert repeated_passages(docs.limit(0)).count() == 0


def test_next_rows_across_ranges(spark, monkeypatch):
    monkeypatch.setattr("cabflow.llm.fingerprints.ROWS_PER_RANGE", 3)
    monkeypatch.setattr("cabflow.llm.fingerprints.FAN_OUT", 4)
    keys = [-5, 0, 1, 2, 3, 50, 51, 1000, 10**12, *range(200, 260)]
    found = dict(with_next(spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string"), "k", ["v"]).select("k", "next_v").collect())
    order = sorted(keys, reverse=True)
    assert found == {k: str(after) for k, after in zip(order, order[1:] + order[:1], strict=True)}


def test_edited_texts_and_their_fingerprints(spark):
    texts = [prose(1, 50), *ODD, prose(2, 90)]
    rows = {r.doc_id: r for r in fingerprint_with_edits(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        body, after = text or "", texts[k - 1] or ""
        cut = len(body) // 3
        assert rows[k].edited == body[: len(body) - cut] + after[:cut]
    assert rows[9].root == rows[10].root != rows[8].root
    assert fingerprint_with_edits(documents(spark, texts).limit(0)).count() == 0


def trees(spark, pairs):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string")
    return with_tree(with_tree(rows, "a", "x"), "b", "y").orderBy("k")


def test_trees_locate_edited_paragraphs(spark):
    lines = [prose(k, 6) for k in range(60)]
    edited = ["new at the top", *lines[:19], "new", *lines[20:40], *lines[41:]]
    both = trees(spark, [("\n".join(edited), "\n".join(lines)), ("same", "same"), (None, ""), ("a\n", "a")])
    rows = both.select(differences(both["x"], both["y"]).alias("new"), "x", "y").collect()
    assert [r.new for r in rows] == [[0, 20], [], [], [1]]
    assert [r.x.root == r.y.root for r in rows] == [False, True, True, False]
    # Each edit changes the section that it is in, or joins or parts two.
    old, new = ({s.digest for s in tree.sections} for tree in (rows[0].y, rows[0].x))
    assert len(old - new) <= 4 < len(old & new) + 4


def test_likeness_is_near_the_unchanged_share(spark):
    unlike = prose(2, 300)
    texts = [prose(1, 300), "q " * 900, "tie tie tie " * 100, "x" * 9000, "\n".join(prose(k, 9) for k in range(40)), ", ".join(prose(k, 3) for k in range(99))]
    both = trees(spark, [(t, t[: len(t) * 2 // 3] + unlike[: len(t) // 3]) for t in texts] + [(texts[0], unlike), (texts[0], texts[0]), ("", "a"), (None, None)])
    got = [r[0] for r in both.select(likeness(both["x"]["root"], both["x"]["phrases"], both["y"]["root"], both["y"]["phrases"])).collect()]
    assert all(0.45 <= x < 0.95 for x in got[: len(texts)]), got
    assert got[len(texts) :] == [0, 1, 0, 1]


@pytest.mark.parametrize("group", [7, 50_000])
def test_mix_meets_its_targets(spark, monkeypatch, group):
    monkeypatch.setattr("cabflow.llm.mixing.ROWS_PER_GROUP", group)
    rows = [(k, prose(k, k % 40), None, ["a", "b", "c", None][k % 4 if k % 3 else 0], None) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(mix_sources(docs).collect())
    assert got == sorted(mix_sources(docs.orderBy("text")).collect()) and len(got) == 400
    size = {s: sum(r.size for r in got if r.source == s) for s in ("a", "b", "c", None)}
    weight, target, share = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(size.values())
    while over := [s for s in size if s not in target and (share - sum(target.values())) * weight[s] / sum(w for x, w in weight.items() if x not in target) >= 2 * size[s]]:
        target |= {s: 2 * size[s] for s in over}
    rest = share - sum(target.values())
    target |= {s: rest * weight[s] / sum(w for x, w in weight.items() if x not in target) for s in size if s not in target}
    for s in size:
        assert abs(next(r.target for r in got if r.source == s) - target[s]) < 1e-6
        assert abs(sum(r.copies * r.size for r in got if r.source == s) - target[s]) <= 40
    assert {r.copies for r in got} <= {0, 1, 2}
    assert mix_sources(documents(spark, [None, ""])).count() == 2


def test_archives_keep_each_payload_once(spark, scratch):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    pages = [(5, "u\r\nx", tricky), (2, None, "é👍"), (9, "w", tricky), (3, "v", None), (4, "v", ""), (1, "z", "once")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc", payloads=True).collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert bytes(got[page_id].payload) == body and got[page_id].payload_bytes == len(body)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert {k: r.refers_to for k, r in got.items()} == {5: None, 2: None, 9: 5, 3: None, 4: 3, 1: None}


def test_archives_are_cut_by_size_and_resolve_a_very_common_payload(spark, scratch):
    """Also where rows repeat whole, a page has no number, and columns have the names of a record's own."""
    pages = [(k, None, "common" if k % 3 else f"page {k} " + "x" * 9000, "extra") for k in range(60)] + [(4, None, "common", "extra"), (None, None, "common", "extra")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload_digest string")
    write_archives(table, f"{scratch}/cut", archive_bytes=40_000, date="2020-02-02T00:00:00Z")
    archives = spark.read.format("binaryFile").load(f"{scratch}/cut").select("length", "content").collect()
    assert len(archives) > 3 and max(a.length for a in archives) < 150_000
    assert all(b"WARC-Date: 2020-02-02T00:00:00Z" in bytes(a.content) for a in archives if a.length)
    for payloads in (False, True):
        got = read_archives(spark, f"{scratch}/cut", payloads)
        expected = sorted((k or -1, 1 if k and k % 3 and k > 1 else None, len(html)) for k, _, html, _ in pages if k != 0) + [(0, None, len(pages[0][2]))]
        assert sorted((r.page_id if r.page_id is not None else -1, r.refers_to or 0, r.payload_bytes) for r in got.collect()) == sorted((k, to or 0, n) for k, to, n in expected)


def test_archives_of_no_pages_and_of_small_payloads(spark, scratch):
    schema = "page_id long, url string, html string"
    write_archives(spark.createDataFrame([], schema), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
    write_archives(spark.createDataFrame([(1, "a", "abc"), (2, "a", "abc"), (3, "a", "abcd"), (4, "a", "abcd")], schema), f"{scratch}/small", smallest_payload=4)
    assert {r.page_id: r.refers_to for r in read_archives(spark, f"{scratch}/small").collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_pipeline_takes_documents_through_all_stages(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.columns == ["doc_id", "source", "piece_ids"] and rows.count() > 50
