"""Weighted rendezvous hashing of records to shards, with a gapless position in each shard.

Every shard draws a number from the record's key; the least number wins.  A new
shard can therefore only win records for itself, and none moves between the
others.  A draw is ``-ln(u) / weight``, so a shard receives records in
proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.session import stored

#: Bytes added to each record for its frame.
RECORD_OVERHEAD = 16


def draw(key: Column, shard: int, weight: float = 1.0) -> Column:
    """The number that ``shard`` draws for ``key``; null keys count as one key of their own."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(unit) / F.lit(float(weight))


def winner(key: Column, weights: Sequence[float]) -> Column:
    """Struct of the least draw and its shard, for shards 0 to ``len(weights) - 1``."""
    draws = [F.struct(draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.array(*draws))


def shard_records(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Place every row of ``docs(doc_id, text)`` in a shard chosen by its ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus the record's
    frame; a null text has no bytes), ``text_crc32``, ``shard``, ``slot``
    (positions from 0 without gaps in each shard) and ``grown_shard`` (the shard
    if one more of ``new_weight`` were added).  Rows with equal or null ids share
    a shard and have slots of their own.

    A shard holds a fixed share of all rows, so it is never numbered as a whole:
    rows are numbered within the part of the input they were read from, and a
    count per shard and part says where each part begins.
    """
    key = F.col("doc_id")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = stored(
        docs.select(
            key, (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"), winner(key, weights).alias("won"),
            draw(key, len(weights), new_weight).alias("new_draw"), F.monotonically_increasing_id().alias("row"),
        ).select(
            "doc_id", "size", "text_crc32", F.col("won.shard").alias("shard"),
            F.when(F.col("new_draw") < F.col("won.draw"), len(weights)).otherwise(F.col("won.shard")).alias("grown_shard"),
            "row", F.shiftright("row", 33).alias("part"),
        ),
        "sharded-records",
    )
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part",
        (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("start"),
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard"
    )
