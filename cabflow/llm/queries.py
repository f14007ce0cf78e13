"""Corpus jobs over a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import in_training_part, table
from cabflow.llm.fingerprints import fingerprint_with_edits, likeness
from cabflow.llm.languages import fit_languages, label_languages
from cabflow.llm.licences import find_licences
from cabflow.llm.mixing import mix_sources
from cabflow.llm.passages import repeated_passages
from cabflow.llm.pieces import encode_documents
from cabflow.llm.quality import judge_quality
from cabflow.llm.search import rank_documents
from cabflow.llm.similar import similar_documents
from cabflow.llm.sketches import near_duplicates
from cabflow.llm.toxicity import fit_toxicity, score_toxicity
from cabflow.llm.warc import read_archives, write_archives
from cabflow.session import work_path


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from the training part only."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs, in_training_part(F.col("doc_id")))
    return label_languages(docs, model).select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "spans")


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the training part's labels only."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"), in_training_part(F.col("doc_id")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (~in_training_part(F.col("doc_id"))).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and how alike they are."""
    found = fingerprint_with_edits(table(spark, folder, "documents"))
    root, phrases = F.col("root"), F.col("phrases")
    return found.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        root.alias("fingerprint"),
        F.col("edited_tree.root").alias("edited_fingerprint"),
        likeness(root, phrases, F.col("edited_tree.root"), F.col("edited_tree.phrases")).alias("near_edited"),
        likeness(root, phrases, F.col("next_root"), F.col("next_phrases")).alias("near_next"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    judged = judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list the records read back."""
    path = work_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return find_licences(table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and its links."""
    return similar_documents(table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from earlier documents."""
    return repeated_passages(table(spark, folder, "documents"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, of which one document is kept."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
