"""A bounded sample of labelled texts on which classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int = 20_000
) -> tuple[list[str], np.ndarray]:
    """At most ``max_rows`` texts with their 0/1 ``label``, chosen by a hash of ``doc_id``.

    Texts over ``max_chars`` are left out of the sample, which bounds the
    driver's memory; texts to be scored are never cut.  Null labels and ids are
    ignored, repeated ids count once, and of conflicting labels the larger holds.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # Bounded by max_rows, so every executor can hold it.
    rows = (
        docs.filter(F.col("text").isNotNull() & (F.length("text") <= max_chars)).select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
        .orderBy("doc_id").collect()
    )
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=np.float64)
