"""Remove long passages that repeat across documents, by content-defined chunks of lines.

Only lines that occur more than once can belong to a repeated passage.  A run of
such lines is cut where the number of occurrences changes, before a line that does
not always follow the same one, and where a rolling hash over neighbouring line
hashes says so.  So the lines of a chunk stand together wherever they occur, and a
passage is cut alike beside any other.  Chunks with equal text form a group;
its first document keeps it.  Blank lines neither part a passage nor tell two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import with_value
from tickmetrics.session import stored

WORDS = r"[^\x20\x09-\x0D]+"


def repeated_chunks(docs: DataFrame, min_words: int = 50, mean_lines: int = 8) -> DataFrame:
    """The lines to remove from ``docs(doc_id, text)``: ``doc_id``, ``text_hash`` and ``runs`` (first and last position from 0, in order).

    Chunks count as repeated if their lines, blank ones aside, are equal byte for byte to those in an
    earlier place (smaller ``doc_id``, nulls first, then earlier in the text).
    Neighbouring repeated chunks go if they have ``min_words`` words together,
    with the blank lines between their lines.
    """
    of_doc = ["doc_id", "text_hash"]
    text_lines = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    # ``at`` counts the lines with words, ``place`` all lines.
    texts = docs.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.filter(text_lines, lambda x: x["line"].rlike(WORDS)).alias("worded")
    )
    lines = texts.select(*of_doc, F.posexplode("worded").alias("at", "of_text")).select(
        *of_doc, "at", "of_text.place", "of_text.line"
    ).withColumn("hash", F.xxhash64("line"))
    # A text's first line follows null, whose hash is a value like any other.
    hashes = F.transform("worded", lambda x: F.xxhash64(x["line"]))
    follows = texts.select(hashes.alias("hashes")).select(
        F.explode(F.arrays_zip(F.col("hashes").alias("hash"), F.concat(F.array(F.xxhash64(F.lit(None))), "hashes").alias("before"))).alias("pair")
    ).select("pair.*").filter("hash is not null")
    often = follows.groupBy("hash").agg(
        F.count("*").alias("times"), (F.min("before") != F.max("before")).alias("after_others")
    ).filter("times > 1")
    repeated = stored(lines.join(often, "hash"), "repeated-lines")

    in_text = Window.partitionBy(*of_doc).orderBy("at")
    rolled = F.xxhash64(F.lag("hash").over(in_text), "hash")
    cut = (
        (F.col("at") != F.lag("at").over(in_text) + 1) | (F.col("times") != F.lag("times").over(in_text))
        | F.col("after_others") | (F.pmod(rolled, F.lit(mean_lines)) == 0)
    )
    # Rows equal in id and text are one document here: one row for each of its lines.
    chunks = (
        repeated.dropDuplicates([*of_doc, "at"])
        .withColumn("cut", F.coalesce(cut, F.lit(True)).cast("int"))
        .withColumn("chunk", F.sum("cut").over(in_text))
        .groupBy(*of_doc, "chunk")
        .agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.min("place").alias("from"), F.max("place").alias("to"),
            F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"),
        )
        .withColumn("body", F.array_join(F.col("lines.line"), "\n"))
        .select(*of_doc, "first", "last", "from", "to", "body", F.regexp_count("body", F.lit(WORDS)).alias("words"))
    )
    chunks = stored(chunks, "line-chunks")
    place = F.struct("doc_id", "text_hash", "first")
    groups = chunks.groupBy("body").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    later = chunks.join(groups, "body").filter(place != F.col("kept")).select(*of_doc, "first", "last", "from", "to", "words")

    by_first = Window.partitionBy(*of_doc).orderBy("first")
    apart = F.coalesce(F.col("first") != F.lag("last").over(by_first) + 1, F.lit(True)).cast("int")
    return (
        later.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_first))
        .groupBy(*of_doc, "run").agg(F.min("from").alias("from"), F.max("to").alias("to"), F.sum("words").alias("words"))
        .filter(F.col("words") >= min_words)
        .groupBy(*of_doc).agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("runs"))
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, mean_lines: int = 8) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_lines`` (0 for most) added.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are, but
    for a ``removed_lines`` of an earlier run, which is replaced.  All
    rows stay, also those whose whole text was a repeat (then empty).  Null,
    empty and blank texts are unchanged.
    """
    found = repeated_chunks(docs, min_words, mean_lines).select(
        F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), F.col("runs").alias("cut_runs")
    )
    runs = found["cut_runs"]
    same = F.xxhash64(docs["text"]).eqNullSafe(found["cut_hash"]) & docs["doc_id"].eqNullSafe(found["cut_id"])

    def between(x: Column) -> Column:
        """The lines before, between and after the runs."""
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(x["runs"])), lambda i: F.slice(
            x["lines"], F.coalesce(F.get(x["runs"], i - 1)["to"] + 2, F.lit(1)),
            F.coalesce(F.get(x["runs"], i)["from"], F.size(x["lines"])) - F.coalesce(F.get(x["runs"], i - 1)["to"] + 1, F.lit(0)),
        )))

    left = with_value(F.struct(F.split(docs["text"], "\n", -1).alias("lines"), runs.alias("runs")), between)
    removed = F.aggregate(runs, F.lit(0), lambda n, run: n + run["to"] - run["from"] + 1)
    text = F.when(runs.isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    return docs.join(found, same, "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )
