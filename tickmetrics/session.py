"""Session helpers: UTC time zone and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All bucketing is defined in UTC, so pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    Where the setting is absent, a session with a local master (all tasks on
    this machine) gets a folder beside its warehouse; on a cluster a missing
    setting is an error, because each machine would write to its own disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tickmetrics-work")


def new_subdir(root: str, name: str) -> str:
    """A fresh, unique folder name under ``root`` for one run of a job."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Like :func:`cut_lineage` it ends the lineage, but later reads can skip
    columns, so it suits wide rows that several steps read in part.
    """
    path = new_subdir(shared_dir(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
