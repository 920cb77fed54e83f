"""Stored tables whose parts are replaced together and that remember what was applied.

A store is a folder with several tables, each cut into parts such as hours or days.
A change writes the parts it touches to new folders and then adds one small file to
``log`` that names them all.  That file is the switch: readers take every part from
the latest change that lists it, so they see all of a change or nothing, and a
change that stopped halfway can be made again.  Changes have names, and one that is
listed is known to be applied.  Nothing is deleted here.  One writer at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmetrics.operators.storage import path_exists

LOG = "change string, version long, table string, part long, folder string"


class Store:
    """The tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def log(self) -> DataFrame:
        path = os.path.join(self.path, "log")
        return self.spark.read.schema(LOG).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], LOG)

    def is_applied(self, change: str) -> bool:
        return not self.log().filter(F.col("change") == change).isEmpty()

    def snapshot(self) -> dict[str, dict[int, str]]:
        """Per table the folder of each part: one entry for every hour or day stored."""
        log = self.log()
        # A change that begins the store afresh has a row without a table.
        begun = log.filter("table is null and folder is not null").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        latest = log.filter((F.col("version") >= begun) & F.col("part").isNotNull()).groupBy("table", "part").agg(F.max_by("folder", "version").alias("folder"))
        found: dict[str, dict[int, str]] = {}
        for r in latest.collect():
            found.setdefault(r["table"], {})[r["part"]] = r["folder"]
        return found

    def read(self, table: str, folders: dict[int, str], parts: list[int] | None = None) -> DataFrame | None:
        """The rows of a table in ``folders`` of a snapshot, or only ``parts`` of it; None if none is stored."""
        wanted = folders if parts is None else {p: folders[p] for p in parts if p in folders}
        paths = [os.path.join(self.path, "data", table, folder, f"part={part}") for part, folder in sorted(wanted.items())]
        return self.spark.read.parquet(*paths) if paths else None


class Change:
    """New parts of a store's tables, invisible until :meth:`commit`.

    ``afresh`` begins the store anew: nothing that earlier changes stored stays.
    """

    def __init__(self, store: Store, name: str, afresh: bool = False) -> None:
        self.store, self.name, self.afresh = store, name, afresh
        self.version = (store.log().agg(F.max("version")).first()[0] or 0) + 1
        self.folder = f"{self.version:010d}-{uuid.uuid4().hex[:8]}"
        self.before, self.parts = {} if afresh else store.snapshot(), {}

    def earlier(self, table: str, parts: list[int]) -> DataFrame | None:
        """What the store holds of ``parts`` before this change."""
        return self.store.read(table, self.before.get(table, {}), parts)

    def write(self, table: str, rows: DataFrame, part: Column, parts: list[int] | None = None) -> DataFrame:
        """Store ``rows`` as the whole content of ``parts``, in each of which some fall; returns them as stored.

        Without ``parts``, they are those that the rows fall in, told by the names of the files written.
        Rows of a part come together in few files, but a large part is divided among tasks.
        """
        path = os.path.join(self.store.path, "data", table, self.folder)
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        written = self.store.spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("part", T.LongType())])).parquet(path).drop("part")
        if parts is None:
            parts = sorted({int(file.split("/part=")[-1].split("/")[0]) for file in written.inputFiles()})
        self.parts[table] = parts
        return written

    def commit(self) -> None:
        rows = [(self.name, self.version, table, part, self.folder) for table, parts in self.parts.items() for part in parts]
        rows.append((self.name, self.version, None, None, self.folder if self.afresh else None))
        self.store.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.store.path, "log"))
