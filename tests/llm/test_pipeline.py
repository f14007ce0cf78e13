"""Every stage of the corpus pipeline on odd rows."""

import os

import corpus_pipeline
from tests.llm.rows import ODD, documents, prose


def test_stages_take_odd_rows_and_clashing_names(spark, sf0001):
    shared = prose(1, 60)
    texts = [*ODD, f"{shared} {prose(2, 80)}", f"{shared} {prose(3, 80)}", prose(4, 40), prose(4, 40)]
    names = ["copies", "_copy", "toxic_score", "group_id", "passages", "node", "n"]
    docs = documents(spark, texts).selectExpr("*", *[f"{k} as {name}" for k, name in enumerate(names)])
    stages = dict(corpus_pipeline.STAGES)
    unique = stages["similar documents"](spark, docs, sf0001)
    assert {r.doc_id for r in unique.collect()} == set(range(len(texts))) - {len(ODD) - 1, len(texts) - 1}
    cut = stages["repeated passages"](spark, docs, sf0001)
    after = {r.doc_id: r for r in cut.collect()}
    assert len(after) == len(texts) and after[len(ODD) + 1].text == prose(3, 80) and after[0].text is None
    mixed = stages["mixing"](spark, docs, sf0001)
    assert {r.text for r in mixed.collect()} <= set(texts) - {None, ""}
    clean = stages["toxicity"](spark, docs, sf0001)
    assert clean.columns == unique.columns == cut.columns == mixed.columns == docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
    assert os.environ["TOKENIZER_DIR"]
