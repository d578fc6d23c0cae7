"""Corpus jobs: each reads the tables of ``data_dir`` and runs one operator over all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import chosen_path, decontamination, line_windows, part_codes, piece_sampling, quality_rules, secret_scan, sharding, suffix_levels, surrogates, tag_paths, token_counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into eight shards of equal row counts."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag those that overflow a 2,048-token context."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the article text out of every web page."""
    return tag_paths.extract_main_text(_table(spark, data_dir, "pages"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share most of their five-word shingles, and count each one's links."""
    return chosen_path.link_near_duplicates(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what is left of each document without the long passages of earlier ones."""
    return suffix_levels.passage_report(_table(spark, data_dir, "documents"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates, keyed by SURROGATE_KEY or, without it, by a key for trials only."""
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY", "trial"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document lies inside benchmark items."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sample_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one reproducible segmentation of each document into vocabulary pieces."""
    return piece_sampling.sample_pieces(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of three or more lines that an earlier document already holds, and repeated shorter texts."""
    return line_windows.drop_repeated_lines(_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document, and keep those that read like trusted writing."""
    documents = _table(spark, data_dir, "documents")
    return quality_rules.judge_texts(documents, quality_rules.fit_likeness(documents, _table(spark, data_dir, "labels")))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each embedding by a short code, and tell how much the codes lose."""
    return part_codes.compress_vectors(_table(spark, data_dir, "embeddings"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and other random strings in every document."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))
