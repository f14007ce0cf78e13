"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes (spark, docs, folder), where ``docs`` is the result of the stage before,
and returns a DataFrame that is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import in_training_part, saved, table
from cabflow.llm.mixing import mix_sources
from cabflow.llm.passages import repeated_passages, without_passages
from cabflow.llm.pieces import encode_documents
from cabflow.llm.similar import similar_documents
from cabflow.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score under 0.5 for toxicity. Null and empty texts stay, and so do all columns, whatever their names."""
    model = fit_toxicity(docs, table(spark, folder, "labels"), in_training_part(F.col("doc_id")))
    rows = docs.select("doc_id", "text", F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    return score_toxicity(rows, model).where("toxic_score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of similar ones. Texts without words have no group and stay."""
    others = similar_documents(docs).where("group_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already; every document stays."""
    return without_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents, so that the sources have their target shares.

    Empty and null texts have no words to take, so they are left out. All columns stay, whatever their names.
    """
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("unused")).drop("unused")
    return docs.join(copies, "doc_id").select(*[docs[f"`{name}`"] for name in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into piece ids, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs.select("doc_id", "source", "text"), model).select("doc_id", "source", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
