"""Live aggregates on made-up rows: their values, and what they keep in state."""

from __future__ import annotations

import datetime as dt

from tickmetrics.sources.tables import SCHEMAS
from tickmetrics.streaming.logs import declare_complete, start_log_ingest


def test_last_entry_waits_until_its_file_has_ended(spark, tmp_path):
    landing, raw = f"{tmp_path}/in", '{"log":"%s","stream":"stdout","time":"2026-03-02T10:00:0%d.123456789Z"}'

    def run(*rows):
        if rows:
            spark.createDataFrame(rows, SCHEMAS["container_logs"]).coalesce(1).write.mode("append").parquet(landing)
        for query in start_log_ingest(spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint"):
            query.awaitTermination()
        return {(r["path"], r["line_no"]): (r["line"], r["ts"].microsecond) for r in spark.read.schema("path string, line_no long, ts timestamp, line string").parquet(f"{tmp_path}/out/entries").collect()}

    # Made-up log lines; an entry ends with a newline.
    first = run(("/c/a/x.log", 1, raw % ("one\\n", 1)), ("/c/a/x.log", 2, raw % ("begins", 2)), ("/c/b/y.log", 1, raw % ("alone", 3)), ("/c/b/y.log", 2, "torn"))
    assert first == {("/c/a/x.log", 1): ("one", 123456)}
    assert run(("/c/a/x.log", 3, raw % (" and ends", 4))) == first
    declare_complete(spark, landing)
    whole = first | {("/c/a/x.log", 2): ("begins and ends", 123456), ("/c/b/y.log", 1): ("alone", 123456)}
    assert run() == whole and run() == whole
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_log_state_has_no_more_parts_than_cores(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    raw = '{"log":"made up\\n","stream":"stdout","time":"2026-03-02T10:00:00Z"}'
    spark.createDataFrame([("/c/a/x.log", 1, raw)], SCHEMAS["container_logs"]).write.parquet(f"{tmp_path}/in")
    spark.conf.set(setting, 3 * cores)
    try:
        entries, quarantine = start_log_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert int(spark.conf.get(setting)) == 3 * cores
        entries.awaitTermination()
        quarantine.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    assert [op["numShufflePartitions"] for op in entries.lastProgress["stateOperators"]] == [cores]
