"""Corpus jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import contaminated
from shoplake.llm.exact_dedup import exact_duplicates
from shoplake.llm.language_model import corpus_counts, score_texts
from shoplake.llm.licences import licences
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.passage_dedup import without_repeated_passages
from shoplake.llm.quality import score_quality, train_quality_model
from shoplake.llm.scratch import Scratch
from shoplake.llm.substring_dedup import without_repeated_strings
from shoplake.llm.toxicity import score_toxicity, train_toxicity_model
from shoplake.llm.training import in_fold, labelled_sample
from shoplake.sources.tables import read_table

#: Bound of the labelled sample that a classifier is fitted on.
TRAINING_ROWS = 8000


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the id that stays of its group of equal texts, the group's
    size, whether this row stays, and the SHA-256 of its normalised text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs).select(
        F.col("doc.doc_id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256,
         row_number() OVER () AS n
  FROM documents
)
SELECT doc_id,
       first(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER same = 1 AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST, n)
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of three quarters
    of the ids; at most ``TRAINING_ROWS`` labelled rows are used."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", 4, 2, TRAINING_ROWS)
    return _judged(score_quality(docs, train_quality_model(sample)), 4, 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of two thirds of
    the ids; at most ``TRAINING_ROWS`` labelled rows are used."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", 3, 1, TRAINING_ROWS)
    return _judged(score_toxicity(docs, train_toxicity_model(sample)), 3, 1)


def _judged(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("row_hash")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of 13 words or more
    that an earlier document holds, and the SHA-256 of the words that are left."""
    left = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a byte model and a word model of
    six sevenths of the documents; the rest are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    counts = Scratch(spark, "language-model").store("counts", corpus_counts(docs.where(~held_out)))
    return score_texts(docs, counts).withColumn("held_out", held_out)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its bytes lie in strings of 100 bytes or more
    that occur earlier, and the SHA-256 of the bytes that are left."""
    left = without_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
