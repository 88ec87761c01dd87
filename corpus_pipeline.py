"""Prepares documents for training a language model, one filter after another.

``run`` takes the documents through all stages. Each stage's result is written to the shared
working folder and read from there by the next, so a stage is never computed twice and a lost
executor costs only the work of its current tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import contamination, lines, near_copies, pieces, quality
from tessera.llm.scratch import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or those learned from the labels of documents still there."""
    return quality.keep_good(docs, quality.rules_from_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share."""
    return lines.without_common_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold too much of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of each document, and the text that they give back."""
    return pieces.encode_texts(docs, Path(os.environ["TOKENIZER_DIR"]) / pieces.MODEL_FILE)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of all documents of ``tables_dir`` that pass every stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
