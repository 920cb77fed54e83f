"""Continuous container-log ingest: the batch log ingest as two checkpointed
streaming queries over the same appended lines.

* Malformed lines (not JSON, or lacking log, stream or time) go to the
  quarantine sink; this query is stateless.
* Valid lines are grouped by file and joined into entries with per-file
  state: pieces of an entry whose last piece has not arrived yet are kept in
  the state store, so an entry split across micro-batches is still written
  once and whole.

Each trigger reads at most ``max_bytes`` of new input; both sinks are
Parquet file sinks partitioned by UTC day, exactly-once through their
checkpoints.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickmetrics.operators.ingest import container_log_lines, log_labels
from tickmetrics.operators.storage import utc_day
from tickmetrics.sources.tables import SCHEMAS

ENTRY = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("stream", T.StringType()),
    T.StructField("line", T.StringType()),
])
PENDING = T.StructType([T.StructField("pieces", T.StringType())])
DEFAULT_MAX_BYTES = 8 * 1024 * 1024
#: The line number of the row by which :func:`declare_complete` ends a file.
END_OF_FILE = (1 << 63) - 1


def _joiner():
    def join(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        path = key[0]
        pieces = json.loads(state.get[0]) if state.exists else []
        for pdf in batches:
            pieces.extend(zip(pdf["line_no"].tolist(), pdf["us"].tolist(), pdf["stream"].tolist(), pdf["log"].tolist()))
        pieces.sort(key=lambda p: p[0])
        out, current = [], []
        for p in pieces:
            if p[0] != END_OF_FILE:
                current.append(p)
            if current and (p[0] == END_OF_FILE or p[3].endswith("\n")):
                out.append(current)
                current = []
        if current:
            state.update((json.dumps(current),))
        elif state.exists:
            state.remove()
        if out:
            rows = []
            for entry in out:
                text = "".join(p[3] for p in entry)
                rows.append((path, entry[0][0], entry[0][1], entry[0][2], text[:-1] if text.endswith("\n") else text))
            df = pd.DataFrame(rows, columns=["path", "line_no", "us", "stream", "line"])
            yield pd.DataFrame({
                "path": df["path"], "line_no": df["line_no"],
                "ts": pd.to_datetime(df["us"], unit="us", utc=True),
                "stream": df["stream"], "line": df["line"],
            })

    return join


def read_log_stream(spark: SparkSession, landing: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Appended raw log lines (``path, line_no, raw``) from Parquet files."""
    return (
        spark.readStream.schema(SCHEMAS["container_logs"])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(landing)
    )


def entry_stream(raw: DataFrame, host: str = "localhost") -> DataFrame:
    """Labelled entries with split pieces rejoined across micro-batches.

    Lines of different files interleave arbitrarily in time, so progress is
    tracked per file, not by an event-time watermark.  A piece without its
    final newline waits in the file's state until the terminating piece
    arrives, or until :func:`declare_complete` says that none will.
    """
    lines = container_log_lines(raw).filter(F.col("valid") | (F.col("line_no") == END_OF_FILE))
    joined = lines.select("path", "line_no", "stream", "log", F.coalesce(F.unix_micros("ts"), F.lit(0)).alias("us")).groupBy("path").applyInPandasWithState(
        _joiner(), ENTRY, PENDING, "append", GroupStateTimeout.NoTimeout
    )
    return joined.select(
        "path", F.regexp_extract("path", r"([^/]+)/[^/]*$", 1).alias("container_id"), "line_no", "ts", "stream",
        "line", log_labels(F.col("path"), host).alias("labels"), utc_day(F.col("ts")).alias("day"),
    )


def quarantine_stream(raw: DataFrame) -> DataFrame:
    """Malformed lines with the reason, stateless."""
    bad = container_log_lines(raw).filter(~F.col("valid") & (F.col("line_no") != END_OF_FILE))
    return bad.select("path", "line_no", "raw", F.lit("malformed runtime log line").alias("reason"))


def declare_complete(spark: SparkSession, landing: str) -> None:
    """Say that the files landed so far have ended: the next run writes entries that still wait for a newline."""
    files = spark.read.schema(SCHEMAS["container_logs"]).parquet(landing).select("path").distinct()
    ends = files.select("path", F.lit(END_OF_FILE).alias("line_no"), F.lit("").alias("raw"))
    ends.write.mode("append").parquet(landing)


def start_log_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str, host: str = "localhost",
                     max_bytes: int = DEFAULT_MAX_BYTES, available_now: bool = True) -> list[StreamingQuery]:
    """Start the entry and quarantine queries; entries land partitioned by day."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    # Every batch opens and saves each part of the state, also those without new lines, so
    # there are no more parts than cores.  A query takes the number when it is first started.
    setting = "spark.sql.shuffle.partitions"
    parts = spark.conf.get(setting)
    spark.conf.set(setting, min(int(parts), spark.sparkContext.defaultParallelism))
    try:
        entries = trig(
            entry_stream(read_log_stream(spark, landing, max_bytes), host).writeStream.format("parquet")
            .outputMode("append").partitionBy("day")
            .option("path", sink + "/entries").option("checkpointLocation", checkpoint + "/entries")
        ).start()
    finally:
        spark.conf.set(setting, parts)
    quarantine = trig(
        quarantine_stream(read_log_stream(spark, landing, max_bytes)).writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink + "/quarantine").option("checkpointLocation", checkpoint + "/quarantine")
    ).start()
    return [entries, quarantine]
