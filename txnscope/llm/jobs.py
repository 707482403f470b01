"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each takes the session and the folder, and returns its result as a DataFrame.  The
tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names, on the driver and on all executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm import (
    bpe_automaton,
    decontamination,
    importance_sampling,
    language_model,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality_model,
    quality_rules,
    token_counts,
    url_rules,
)
from txnscope.llm.text import use_text_batches
from txnscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spans_text(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the spans, comma-joined, in their order."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans and a digest of the base kinds."""
    use_text_batches(spark)
    found = read_table(spark, sf_dir, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]
    spans = F.col("found")
    return found.select("doc_id", *counts, F.sha2(_spans_text(spans, pii.BASE_KINDS), 256).alias("base_sha256"),
                        _spans_text(spans).alias("spans"))


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the web rules on the address of every page."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), spark.createDataFrame(url_rules.WEB_RULES))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, exact or lightly edited."""
    return decontamination.benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, from a model that a seventh of them is kept from."""
    return language_model.score_with_held_out(read_table(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    return packed(read_table(spark, sf_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces with their place and a checksum instead of their token ids."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def rate_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels."""
    return quality_model.rate_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def find_license_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every known licence text in the documents."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"), licenses.known_licenses(spark))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def judge_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text that they decode to."""
    use_text_batches(spark)
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = read_table(spark, sf_dir, "documents").select(
        "doc_id", bpe_automaton.token_ids(spark, "text", tokenizer).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe_automaton.decoded_text(spark, "ids", tokenizer), 256).alias("decoded_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth that is drawn to resemble the benchmark."""
    return importance_sampling.resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
