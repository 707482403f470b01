"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  All but the last return documents with their columns.
What a stage returns is written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.llm.decontamination import drop_contaminated
from txnscope.llm.jobs import tokenizer_file
from txnscope.llm.near_duplicates import keep_one_of_each_group
from txnscope.llm.packing import training_sequences
from txnscope.llm.pii import mask_personal_data
from txnscope.llm.quality_rules import keep_good_documents
from txnscope.session import run_folder
from txnscope.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and places their tokens in training sequences."""
    return training_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the training sequences of what is left."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
