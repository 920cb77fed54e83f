"""Repair the structure of conversations with the cheapest edits.

A good conversation may open with a system turn, then user and assistant take
turns and the assistant has the last word.  Blank and repeated turns must go;
others can stay, change their role or go, and empty turns can be added.  The edits
are found by iterative-deepening A*: a depth-first search tries them in the order
of their letters under a cost bound that rises until a path fits.  What each state
could not do within a budget is remembered, so nothing is searched twice.

Long conversations are searched in pieces, each for every role that may come
before and after it; a short last step per conversation picks the pieces that fit.
So the texts of a conversation are never together in one task.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.session import stored

#: Turns whose rows are put in order together, and rows searched together.
TURNS, ROWS = 4096, 64
WAYS = "array<struct<before:int,after:int,cost:long,script:string>>"
#: The letters of an audit for those of a script.
AUDIT = str.maketrans("UAua", "RRII")
BLANK = " \t\n\x0b\x0c\r"

#: What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT, DONE = range(5)
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """What can be done at a turn: script letter, cost, next state and turns used, in the order of the audit letters.

    A turn is the first letter of its role (``x``: another role), in upper case if
    its text breaks off, or ``-`` if it must go.  Script letters are ``D`` and ``K``,
    ``u`` and ``a`` for added turns, ``U`` and ``A`` for turns given that role.
    """
    role, after = ("a", ASSISTANT) if state == USER else ("u", USER)
    edits = [("D", DELETE, state, 1), (role, INSERT, after, 0)]
    if turn == "-":
        return edits
    more = UNFINISHED if turn.isupper() else 0
    if turn.lower() == role:
        return [*edits, ("K", more, after, 1)]
    if turn.lower() == "s" and state == NOTHING:
        edits.append(("K", more, SYSTEM, 1))
    return [*edits, (role.upper(), REROLE + more, after, 1)]


EDITS = {(turn, state): _edits(turn, state) for turn in "uasxUASX-" for state in range(4)}
LEAST = {turn: 0 if turn in "uas" else 1 if turn == "x" else DELETE for turn in "uasxUASX-"}


@lru_cache(maxsize=1 << 14)
def cheapest(turns: str, state: int, goal: int) -> tuple[int, str] | None:
    """Cost and script of the cheapest edits that lead from ``state`` to ``goal``; of equal ones the first by letters.

    ``DONE`` is any state in which a conversation may end.  None if there is no way.
    """
    if goal == NOTHING != state or goal == SYSTEM != state and (state != NOTHING or "s" not in turns.lower()):
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + LEAST[turn])
    least.reverse()
    # The greatest budget with which a state failed; it stays true under higher bounds.
    failed: dict[tuple[int, int], int] = {}
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        script: list[str] = []
        path = [[0, state, bound, 0]]
        while path:
            at, now, left, tried = path[-1]
            if at == len(turns):
                if now == goal or goal == DONE and now in (NOTHING, ASSISTANT):
                    return bound, "".join(script)
                edits = [EDITS["-", now][1]] if goal == DONE else []
            else:
                edits = EDITS[turns[at], now]
            if least[at] > left or failed.get((at, now), -1) >= left or tried == len(edits):
                failed[at, now] = max(left, failed.get((at, now), -1))
                path.pop()
                if script:
                    script.pop()
                continue
            path[-1][3] += 1
            letter, cost, after, used = edits[tried]
            if cost <= left:
                path.append([at + used, after, left - cost, 0])
                script.append(letter)
    return None


def _ways(turns: pd.Series, is_first: pd.Series, is_last: pd.Series) -> pd.Series:
    """The cheapest scripts of a piece for all states before and after it that can occur."""
    found = []
    for piece, first, last in zip(turns, is_first, is_last):
        ends = [(a, b) for a in ([NOTHING] if first else range(4)) for b in ([DONE] if last else range(4))]
        found.append([(a, b, *way) for a, b in ends if (way := cheapest(piece, a, b))])
    return pd.Series([[dict(zip(("before", "after", "cost", "script"), w)) for w in ways] for ways in found])


def _joined(pieces: pd.Series) -> pd.DataFrame:
    """The cheapest way through the pieces of each conversation, first by letters among equal ones.

    Scripts of a piece end with an edit of its last row, so none is the beginning of
    another, and the order of two conversations so far decides before the piece after them.
    """
    costs, scripts = [], []
    for conversation in pieces:
        best, steps = {NOTHING: (0, 0)}, []
        for piece in conversation:
            reached: dict[int, tuple] = {}
            for w in piece["ways"]:
                if w["before"] in best:
                    cost, rank = best[w["before"]]
                    way = (cost + w["cost"], rank, w["script"].translate(AUDIT), w["before"], w["script"])
                    reached[w["after"]] = min(way, reached.get(w["after"], way))
            ranks = {x: i for i, x in enumerate(sorted(reached, key=lambda x: reached[x][1:3]))}
            best = {x: (way[0], ranks[x]) for x, way in reached.items()}
            steps.append(reached)
        costs.append(best[DONE][0])
        state, back = DONE, []
        for reached in reversed(steps):
            back.append(reached[state][4])
            state = reached[state][3]
        scripts.append(back[::-1])
    return pd.DataFrame({"cost": costs, "scripts": scripts})


def _in_order(rows: DataFrame) -> DataFrame:
    """Every row with its place: a range of turns and its number there."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("span", F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), "role", "text")
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    initial = F.left("role", F.lit(1))
    return rows.withColumn("at", F.row_number().over(order) - 1).select(
        "*", F.floor(F.col("at") / ROWS).alias("piece"), F.md5(F.col("text").cast("binary")).alias("digest"),
        F.when(initial.isin("u", "a", "s"), initial).otherwise("x").alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )


def _with(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``left`` joined to ``right`` on ``keys``, of which null equals null."""
    right = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"other_{k}" for k in keys])


def _pieces(rows: DataFrame) -> DataFrame:
    """The turns of up to ``ROWS`` rows as letters, with the counts of their faults."""
    place = F.struct("span", "at")
    repeated = rows.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = F.col("first").isNotNull() & (place != F.col("first"))
    faults = _with(rows.drop("text"), repeated, ["conv_id", "role", "digest"], "left").withColumn(
        "fault", F.when((F.col("fault") == "blank") | ~F.coalesce(again, F.lit(False)), F.col("fault")).otherwise("duplicate")
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    together = F.array_sort(F.collect_list(F.struct("at", letter.alias("turn"), "initial")))
    return faults.groupBy("conv_id", "span", "piece").agg(
        together.alias("rows"), F.min("turn").alias("least_turn"), F.max("turn").alias("last_turn"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    ).select("*", F.array_join("rows.turn", "").alias("turns"), F.array_join("rows.initial", "").alias("initials")).drop("rows")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ails each conversation and how it is repaired, and the repaired turns.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used.  A conversation's rows are taken by turn (nulls first), then role and text.
    Null roles and texts count as empty, and rows without ``conv_id`` are one
    conversation.

    The first table has per conversation ``gaps`` (turns missing between the first
    and the last), ``blank``, ``duplicate`` and ``truncated`` (rows by their first
    fault), ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and
    ``audit``, one letter for each edit: D(elete), I(nsert), K(eep), R(erole).  The second has
    ``conv_id``, ``span``, ``at`` and ``nth``, which give the order, ``role`` and ``text``.
    A conversation of which nothing is left has no rows there.
    """
    rows = stored(_in_order(rows), "turns")
    in_order = Window.partitionBy("conv_id").orderBy("span", "piece")
    pieces = _pieces(rows).select(
        "*", F.lag("initials").over(in_order).isNull().alias("is_first"), F.lead("initials").over(in_order).isNull().alias("is_last"),
        F.concat(F.coalesce(F.right(F.lag("initials").over(in_order), F.lit(1)), F.lit("")), "initials").alias("beside"),
    ).withColumn("illegal", F.length("beside") - 1 - F.regexp_count("beside", F.lit("(?=su|ua|au)")))
    pieces = pieces.withColumn("ways", F.pandas_udf(_ways, WAYS)("turns", "is_first", "is_last"))
    different = rows.filter("turn is not null").groupBy("conv_id", "span").agg(F.count_distinct("turn").alias("turns")).groupBy("conv_id").agg(F.sum("turns").alias("turns"))
    whole = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("span", "piece", "ways"))).alias("pieces"),
        (F.max("last_turn") - F.min("least_turn") + 1).alias("range"),
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
    ).withColumn("repair", F.pandas_udf(_joined, "struct<cost:long,scripts:array<string>>")("pieces"))
    whole = stored(whole.select("*", F.transform("pieces", lambda p, i: F.struct(p["span"], p["piece"], F.col("repair.scripts")[i].alias("script"))).alias("edits")).drop("pieces"), "repairs")
    report = _with(whole, different, ["conv_id"], "left").select(
        "conv_id", F.coalesce(F.col("range") - F.col("turns"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal",
        "repair.cost", F.translate(F.array_join("repair.scripts", ""), "UAua", "RRII").alias("audit"),
    )
    return report, _repaired(rows, whole.select("conv_id", F.explode("edits").alias("edit")).select("conv_id", "edit.*"))


def _repaired(rows: DataFrame, scripts: DataFrame) -> DataFrame:
    """Carry the scripts out, row by row."""
    names = {"u": "user", "a": "assistant"}

    def named(letter: Column) -> Column:
        return F.when(F.lower(letter) == "u", names["u"]).otherwise(names["a"])

    def added(letters: Column) -> Column:
        return F.transform(F.filter(F.split(letters, ""), lambda x: x != ""), lambda x: F.struct(named(x).alias("role"), F.lit("").alias("text")))

    # One part for each row: turns added before it, then its own edit; the last may be followed by more.
    parts = scripts.select("conv_id", "span", "piece", F.regexp_extract_all("script", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0)).alias("parts"))
    parts = parts.select("conv_id", "span", "piece", F.posexplode("parts").alias("nth", "part")).select(
        "conv_id", "span", (F.col("piece") * ROWS + F.col("nth")).alias("at"), "part"
    )
    own = F.regexp_extract("part", "[DKUA]", 0)
    kept = F.struct(F.when(own == "K", F.col("role")).otherwise(named(own)).alias("role"), "text")
    turns = F.concat(
        added(F.regexp_extract("part", "^[ua]*", 0)),
        F.when(own != "D", F.array(kept)).otherwise(F.array().cast("array<struct<role:string,text:string>>")),
        added(F.regexp_extract("part", "[DKUA]([ua]*)$", 1)),
    )
    return _with(rows.select("conv_id", "span", "at", "role", "text"), parts, ["conv_id", "span", "at"], "inner").select(
        "conv_id", "span", "at", F.posexplode(turns).alias("nth", "new")
    ).select("conv_id", "span", "at", "nth", "new.role", "new.text")
