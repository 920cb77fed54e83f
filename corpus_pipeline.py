"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Every stage takes the documents that the one before has kept, as stored, and
returns the columns of ``documents``; the last returns the tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.bpe import encode_documents
from tickmetrics.llm.line_chunks import WORDS, remove_repeated_passages
from tickmetrics.llm.mixing import mixed_documents
from tickmetrics.llm.near_text import keep_one_per_group
from tickmetrics.llm.queries import training_labels
from tickmetrics.llm.toxicity import without_toxic
from tickmetrics.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return without_toxic(docs, training_labels(spark, sf_dir))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that repeat an earlier document's go, and documents of which nothing is left."""
    cleaned = remove_repeated_passages(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(WORDS))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources get their target weights: documents are left out or repeated."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), (F.length("decoded")).alias("n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-dedup", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
