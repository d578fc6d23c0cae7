"""Preparation of a training corpus in five stages, each a Spark job over all documents.

Every stage takes the documents that the one before kept, as a Parquet table in the
cluster's shared folder, so a failed run can be taken up at its last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.chosen_path import keep_one_of_each
from parcelflow.llm.decontamination import drop_contaminated
from parcelflow.llm.jobs import tokenizer_file
from parcelflow.llm.line_windows import drop_repeated_lines
from parcelflow.llm.piece_sampling import sample_pieces
from parcelflow.llm.quality_rules import keep_good
from parcelflow.llm.storage import store


def _quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))


def _lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document left without text goes."""
    cut = drop_repeated_lines(documents)
    return cut.where("n_removed_lines = 0 or trim(text) <> ''").select(*documents.columns)


def _near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(documents)


def _benchmark(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def _pieces(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write each text as sampled vocabulary pieces."""
    return sample_pieces(documents, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", _quality),
    ("line dedup", _lines),
    ("n-gram Jaccard join", _near_duplicates),
    ("benchmark decontamination", _benchmark),
    ("SentencePiece encoding and decoding", _pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, data_dir), name.lower().replace(" ", "-"))
    return documents
