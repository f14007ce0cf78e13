"""Operators that treat each text by itself: encoding, languages, toxicity, quality and licences."""

import os
import re
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.llm.languages import fit_languages, label_languages
from cabflow.llm.licences import find_licences
from cabflow.llm.pieces import encode_documents, encoder
from cabflow.llm.quality import judge_quality
from cabflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import ODD, SCHEMA, documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \nab_.▁²the"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_pieces_equal_the_library(text):
    ids = encoder(MODEL).encode(text)
    assert ids == LIBRARY.encode(text)
    assert encoder(MODEL).decode(ids) == LIBRARY.decode(ids)


def test_long_segments_are_encoded_but_not_kept():
    codec, long = encoder(MODEL), "ab" * 5000
    assert codec.encode(long) == LIBRARY.encode(long)
    assert max(map(len, codec)) < 100


def test_documents_are_encoded_whole_with_an_end_id(spark):
    texts = [*ODD, prose(1, 5000)]
    docs = documents(spark, texts).withColumn("piece_ids", F.lit("clashing name"))
    rows = encode_documents(docs, MODEL).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [[*LIBRARY.encode(t or ""), LIBRARY.eos_id()] for t in texts]
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    # Made-up languages: each draws its words from letters of its own.
    def text(letters, seed):
        return re.sub("[a-z]", lambda m: letters[ord(m.group()) % len(letters)], prose(seed, 40))

    rows = [(k, text(letters, k), lang, None, None) for k, (lang, letters) in enumerate([("aa", "aeiklm"), ("bb", "osuprt"), ("cc", "абвгде")] * 12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs, F.col("doc_id") < 24)
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang, _, _ in rows)
    mixed = text("aeiklm", 50) + " " + text("osuprt", 51) + " " + text("aeiklm", 52)
    found = label_languages(documents(spark, [mixed, *ODD]), model).orderBy("doc_id").collect()
    assert [s.lang for s in found[0].spans] == ["aa", "bb", "aa"]
    assert [r.lang_pred for r in found[1:4]] == ["und"] * 3
    assert label_languages(docs.limit(0), model).count() == 0


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    # "zork" plays the insult in these made-up texts.
    texts = [f"{prose(k, 8)}. {prose(k + 900, 4)}{' you zork' * (k % 3 == 0)} {prose(k + 500, 4)}. {prose(k + 300, 8)}" for k in range(90)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = fit_toxicity(docs, labels, F.col("doc_id") < 60)
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert all((r.toxic_score >= 0.5) == (r.doc_id % 3 == 0) for r in rows)
    span = rows[60].toxic_sentences[0]
    assert "zork" in rows[60].text[span.begin : span.end] and "." not in rows[60].text[span.begin : span.end]
    assert all(r.toxic_score < 0.5 for r in score_toxicity(documents(spark, ODD), model).collect())
    assert fit_toxicity(docs, labels.limit(0), F.lit(True)).weights == {}


def test_quality_measures_and_verdicts(spark):
    junk = ["### ".join(prose(k, 60).split()) for k in range(6)] + [prose(k, 60).upper().replace(" ", "!! ") for k in range(6)]
    repeats = ["a b c d e x a b c d e " + prose(7, 9), "same line here\nother\nsame line here\n\n", "q " * 40]
    texts = [prose(k + 100, 80) for k in range(60)] + junk + repeats + ODD
    rows = judge_quality(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + n for k, w in enumerate(windows) if counts[w] > 1 for n in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert all(r.kept for r in rows[:60]) and not any(r.kept for r in rows[60:72])
    assert judge_quality(documents(spark, texts).limit(0)).count() == 0


def test_licence_notices_with_small_changes(spark):
    texts = [
        f"{prose(1, 9)}.\nReleased under the MIT License.\n{prose(2, 9)}.",
        "This document is licensed under the Apache License, Version 2.0. More text.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
        "You need a driving license for that.",
        *ODD,
    ]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id", "begin").collect()
    assert [(r.doc_id, r.licence) for r in rows] == [(0, "MIT"), (1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (3, "CC-BY-4.0"), (4, "GPL-3.0"), (4, "all-rights-reserved")]
    assert all(texts[r.doc_id][r.begin : r.end] == r.notice for r in rows)


def test_real_licence_texts_and_headers_are_known(spark):
    texts = [
        "MIT License\n\nCopyright (c) 2020 Some Body\n",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use it.",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. more",
        "This work is licensed under the GNU General\nPublic License, version 2.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        f"{prose(1, 10)} released under the MIT License.",
        # None of these is a notice of a known licence.
        "Redistribution and use of old chairs is our trade.",
        "You can redistribute it under the terms of your own license.",
        f"{prose(2, 30_000)} license {prose(3, 30_000)}",
    ]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id", "begin").collect()
    assert [(r.doc_id, r.licence) for r in rows] == [(0, "MIT"), (1, "MIT"), (2, "GPL-3.0"), (3, "BSD"), (4, "GPL-2.0"), (5, "Apache-2.0"), (6, "MIT")]
    assert find_licences(documents(spark, texts).limit(0)).count() == 0
