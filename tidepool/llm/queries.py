"""The training-data operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    byte_bpe,
    context_mixing,
    decontaminate,
    lexical_search,
    license_scan,
    near_duplicates,
    nearest,
    quality,
    secret_scan,
    source_mix,
    toxicity,
    url_filter,
)
from tidepool.session import ensure_settings


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block verdict of every page's URL, with the rule behind it."""
    return url_filter.judge_urls(table(spark, folder, "pages"), url_filter.rule_table(spark))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by target weight takes."""
    return source_mix.mix_sources(table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or is given under."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"), license_scan.template_pairs(spark))
    return found.drop("spans")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and whether they look live or copied."""
    return secret_scan.find_secrets(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    return quality.rate_quality(docs, quality.train_quality(docs, table(spark, folder, "labels")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, folder, "documents")
    return toxicity.rate_toxicity(docs, toxicity.train_toxicity(docs, table(spark, folder, "labels")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    return decontaminate.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.link_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest.find_nearest(table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model learnt from most documents finds each text."""
    return context_mixing.score_documents(table(spark, folder, "documents"))


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its token ids and of what they decode to.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default it is the folder that ``TOKENIZER_DIR`` names.
    """
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokens)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(F.col("ids"), tokens), 256).alias("decoded_sha256"))
