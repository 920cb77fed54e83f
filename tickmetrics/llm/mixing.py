"""Mix sources to target weights by Sainte-Lague apportionment of equal-word blocks.

A source's documents lie in a seeded order on a line of words, cut into blocks
of equal length.  The mix holds a fixed number of blocks; each goes to the
source with the highest quotient ``target / (2 * blocks so far + 1)``.  Sources too
small for that length share shorter blocks among themselves in the same way.  A source
takes all its blocks as often as its quota holds them, and the rest from blocks
in seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Blocks that a source and its target hold at least, unless blocks of one word are too long for that.
LEAST_BLOCKS = 50


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, line, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn.  They
    divide ``share`` times all words by weight, but none gets over ``most`` times
    its own; what is above is divided again.  That ends where every source below
    its limit gets the same number of words per unit of weight, found here from
    running sums over the sources by limit per weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(order) - 1) % len(weights)]
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = (F.sum("source_size").over(whole) * F.lit(float(share)) - F.sum("limit").over(up_to) + F.col("limit")) / (
        F.sum("weight").over(whole) - F.sum("weight").over(up_to) + F.col("weight")
    )
    # The rate rises while sources at their limit are taken out and falls once a free one is.
    return (
        sizes.withColumn("weight", turn).withColumn("limit", limit).withColumn("rate", rate)
        .withColumn("target", F.least("limit", F.max("rate").over(whole) * F.col("weight")))
        .select("source", "line", "source_size", "target")
    )


def with_block_words(targets: DataFrame, longest: int) -> DataFrame:
    """Add ``block_words``: ``longest``, halved until the source and its target hold ``LEAST_BLOCKS`` blocks."""
    halvings = F.ceil(F.log2(F.lit(longest * LEAST_BLOCKS) / F.least("target", "source_size")))
    shorter = F.floor(F.lit(longest) / F.pow(F.lit(2.0), F.greatest(halvings, F.lit(0))))
    return targets.withColumn("block_words", F.when(F.col("target") > 0, F.greatest(shorter, F.lit(1))).otherwise(longest).cast("long"))


def apportion(targets: DataFrame) -> DataFrame:
    """Add ``quota``: each source's number of blocks by highest quotients among the sources with equal ``block_words``.

    With ``n`` sources, quotas differ from ``target`` in blocks by a share of at
    most ``n / 2`` in all blocks and by one half, so only the bids in between are ranked.
    """
    alike = Window.partitionBy("block_words")
    total, spread = F.sum("target").over(alike), F.count("*").over(alike) / 2
    share = F.col("target") / F.col("total")
    sure = F.greatest(F.floor(share * (F.col("blocks") - F.col("spread")) - 1.5), F.lit(0))
    bids = (
        targets.filter("target > 0").withColumn("total", total).withColumn("spread", spread)
        .withColumn("blocks", F.round(F.col("total") / F.col("block_words")))
        .withColumn("sure", sure).withColumn("open", F.col("blocks") - F.sum("sure").over(alike))
        .withColumn("won", F.explode(F.sequence("sure", F.ceil(share * (F.col("blocks") + F.col("spread")) + 1.5))))
    )
    rank = F.row_number().over(alike.orderBy((F.col("target") / (2 * F.col("won") + 1)).desc(), "line", "won"))
    quotas = bids.withColumn("rank", rank).groupBy("line").agg((F.first("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("quota"))
    return targets.join(quotas, "line", "left").fillna(0, ["quota"])


def _line(source: Column) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def chosen_blocks(sources: DataFrame, most: float, seed: int) -> DataFrame:
    """Every block of each source's line: ``passes`` over the whole line, whether the
    block is ``chosen`` once more, and the chosen words ``before`` it.

    There are about as many rows as the mix has blocks, whatever the input's size.
    """
    block_words = F.col("block_words")
    on_line = F.ceil(F.col("source_size") / block_words)
    quota = F.least("quota", F.floor(on_line * F.lit(float(most))))
    seeded = Window.partitionBy("line").orderBy(F.xxhash64(F.lit(seed), "line", "block"), "block")
    before = Window.partitionBy("line").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.filter("source_size > 0")
        .select("line", "source_size", "block_words", on_line.alias("on_line"), quota.alias("quota"))
        .withColumn("passes", F.floor(F.col("quota") / F.col("on_line")))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("on_line") - 1)))
        .withColumn("chosen", (F.row_number().over(seeded) <= F.col("quota") % F.col("on_line")).cast("long"))
        .withColumn("held", F.least(block_words, F.col("source_size") - F.col("block") * block_words))
        .withColumn("before", F.coalesce(F.sum(F.col("chosen") * F.col("held")).over(before), F.lit(0)))
        .select("line", "block", "passes", "chosen", "before")
    )


def with_words_taken(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``taken`` to rows that lie at ``start`` on their source's ``line`` and are ``length`` words long."""
    block_words = F.col("block_words")
    last = F.greatest(F.col("start") + F.col("length") - 1, F.col("start"))
    first_of, last_of = (
        blocks.select("line", *[F.col(c).alias(f"{end}_{c}") for c in ("block", "passes", "chosen", "before")])
        for end in ("first", "last")
    )
    inside = F.col("start") % block_words
    upto = F.col("start") + F.col("length") - F.col("last_block") * block_words
    taken = (
        F.col("first_passes") * F.col("length") + F.col("last_before") + F.col("last_chosen") * upto
        - F.col("first_before") - F.col("first_chosen") * inside
    )
    return (
        rows.withColumn("first_block", F.floor(F.col("start") / block_words)).withColumn("last_block", F.floor(last / block_words))
        .join(first_of, ["line", "first_block"], "left").join(last_of, ["line", "last_block"], "left")
        .withColumn("taken", F.when(F.col("length") > 0, F.coalesce(taken, F.lit(0))).otherwise(0).cast("long"))
        .select(*rows.columns, "taken")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    blocks: int = 20_000, seed: int = 17, rows_per_cell: int = 4096, by_copy: bool = True,
) -> DataFrame:
    """How many words a mix takes from each document of ``docs(doc_id, source, text)``.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` in words (0 for
    null), ``source_size``, ``target`` (of the source) and ``taken``: one row for
    each row of ``docs``, or with ``by_copy=False`` one for all rows equal in id,
    source and text, with their number in ``copies``.  A null source is a source
    of its own.  Nothing has over ``most`` times its size taken, and a source's
    words differ from its target by about one block; the longest blocks are as
    long as if the whole mix had ``blocks`` of them, and small sources have at
    least some ``LEAST_BLOCKS`` shorter ones.  The same rows give the same mix however they are stored.

    A large source is not ordered in one task: its rows lie in cells by a seeded
    hash, each with about ``rows_per_cell`` rows, and only the cells' sums are added up.
    """
    runs = stored(
        docs.select(
            "doc_id", "source", _line(F.col("source")).alias("line"), F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        ).groupBy("doc_id", "source", "line", "size", "text_hash").agg(F.count("*").alias("copies")),
        "document-sizes",
    )
    length = F.col("size") * F.col("copies")
    sizes = runs.groupBy("source", "line").agg(F.sum(length).alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    words = targets.agg(F.sum("target")).first()[0] or 0
    longest = max(1, math.ceil(words / blocks))
    sources = stored(apportion(with_block_words(targets, longest)), "source-quotas")

    cells = max(1, runs.count() // rows_per_cell)
    runs = runs.withColumn("length", length).withColumn(
        "cell", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(cells))
    )
    cell_ends = F.sum("words").over(Window.partitionBy("line").orderBy("cell"))
    starts = (
        runs.groupBy("line", "cell").agg(F.sum("length").alias("words"))
        .withColumn("cell_start", cell_ends - F.col("words"))
        .join(sources.select("line", "source_size", "target", "block_words"), "line")
        .select("line", "cell", "cell_start", "source_size", "target", "block_words")
    )
    within = Window.partitionBy("line", "cell").orderBy(F.xxhash64("text_hash", "doc_id", F.lit(seed)), "doc_id", "text_hash")
    placed = (
        runs.withColumn("within", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .join(starts, ["line", "cell"]).withColumn("start", F.col("cell_start") + F.col("within"))
    )
    if by_copy:
        placed = (
            placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .withColumn("start", F.col("start") + F.col("copy") * F.col("size")).withColumn("length", F.col("size"))
        )
    return with_words_taken(placed, chosen_blocks(sources, most, seed)).select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", "taken", *([] if by_copy else ["copies"])
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **parameters) -> DataFrame:
    """``docs`` as the mix has them: whole documents, as often as the mix takes their words.

    A fraction of a document is rounded up or down by a seeded draw with that
    chance, so the expected words of a source are those taken, however long its
    documents are.  Documents without words are no part of a mix by words and
    stay as they are.
    """
    times = F.col("taken") / (F.col("size") * F.col("copies"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), "text_hash"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    mix = mix_sources(docs, by_copy=False, seed=seed, **parameters).select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("text_hash").alias("mix_hash"),
        F.when(F.col("size") == 0, 1).otherwise(F.floor(times + draw)).cast("int").alias("mix_times"),
    ).filter("mix_times > 0")
    same = (
        F.xxhash64(docs["text"]).eqNullSafe(mix["mix_hash"]) & docs["doc_id"].eqNullSafe(mix["mix_id"])
        & docs["source"].eqNullSafe(mix["mix_source"])
    )
    row = F.struct(*[docs[c] for c in docs.columns])
    return docs.join(mix, same).select(F.explode(F.array_repeat(row, mix["mix_times"])).alias("row")).select("row.*")
