"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the
stage before it kept.  All but the last return documents with the columns that
they came with; the last returns the place of every document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import without_contaminated
from shoplake.llm.exact_dedup import exact_duplicates
from shoplake.llm.jobs import TRAINING_ROWS
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import train_quality_model, with_quality
from shoplake.llm.scratch import Scratch
from shoplake.llm.training import labelled_sample
from shoplake.sources.tables import read_table

#: A document goes if it is more likely of low than of good quality.
LEAST_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", 4, 2, TRAINING_ROWS)
    return with_quality(docs, train_quality_model(sample), LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_duplicates(docs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates stays."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id"), "row_hash")
    same = F.xxhash64("doc_id", "text") == F.col("row_hash")
    return docs.join(copies, same & F.col("doc_id").eqNullSafe(F.col("copy_id")), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder.

    Each stage's result is stored in the session's shared folder, and the next
    stage reads it from there.
    """
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage-{i}", stage(spark, docs, data_dir))
    return docs
