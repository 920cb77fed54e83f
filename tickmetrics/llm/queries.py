"""The operators over whole tables, each as a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm import (
    bpe, fill_in_middle, graph_search, line_chunks, mixing, near_text, near_vectors, personal_data, quality, sharding, toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "labels").filter(~held_out(F.col("doc_id")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings for every 20th one."""
    vectors = _table(spark, root, "embeddings")
    return graph_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, root, "documents")
    model = toxicity.toxicity_model(docs, training_labels(spark, root))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_vectors_linked(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(_table(spark, root, "documents"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one's."""
    return line_chunks.remove_repeated_passages(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; the share of good ones is high, so 0.3 is enough to keep one."""
    docs = _table(spark, root, "documents")
    model = quality.quality_model(docs, training_labels(spark, root))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_texts_linked(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_text.near_duplicates(_table(spark, root, "documents"), width=4)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 equal shards, and its shard if there were 41."""
    return sharding.shard_records(_table(spark, root, "documents"), [1.0] * 40).withColumn("law", F.lit("key"))


def personal_data_places(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts of the frequent kinds, and all places as text."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    frequent = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def only(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in frequent],
        F.sha2(listed(only(*frequent)).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"),
    )


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged to learn filling in its middle, with digests of the result and of the text rebuilt from it."""
    done = fill_in_middle.fill_in_middle(_table(spark, root, "documents"))
    rebuilt = fill_in_middle.restored(F.col("fim.form"), F.col("fim.output"))
    return done.select(
        "doc_id", F.col("fim.chars").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(F.col("fim.output").cast("binary"), 256).alias("output_sha256"), F.sha2(rebuilt.cast("binary"), 256).alias("restored_sha256"),
    )
