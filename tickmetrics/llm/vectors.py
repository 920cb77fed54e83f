"""Which rows of an embedding table can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """``(vec_id, embedding)`` of comparable rows, their number and their length.

    Left out are null ids, null and zero vectors, vectors with null or
    non-finite components, and those of another length than the most frequent
    one.  Rows that share an id count once, with the least of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    fit = fit.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    found = fit.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, count = (found["length"], found["count"]) if found else (1, 0)
    return fit.filter(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), count, length


def matrix(column: pd.Series, length: int) -> np.ndarray:
    """The vectors of a pandas column as rows of 32-bit floats, as they are stored."""
    return np.stack(column.to_list()).astype(np.float32) if len(column) else np.zeros((0, length), dtype=np.float32)
