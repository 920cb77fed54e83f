"""Label-set text ``{k="v",...}`` as Spark expressions.

Stored label sets are text whose key order varies between series and whose
values escape ``\\``, ``"`` and newline.  A series is identified by its
canonical text: empty values dropped, keys sorted by code point, values
re-escaped, no spaces.  The canonical text is an ordinary string column, so
it can be joined on, hashed for a shuffle and used to partition windows,
which a map column cannot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One label pair: a name, then a double-quoted value with backslash escapes.
# The value is written as an unrolled loop with possessive quantifiers, which
# matches the same text as ``(?:[^"\\]|\\.)*`` without per-character
# backtracking state in the JVM regex engine.
PAIR_PATTERN = r'([A-Za-z_][A-Za-z0-9_]*)\s*=\s*"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

_PAIR_TYPE = "array<struct<k:string,i:int,v:string>>"

_NUL = "\u0000"


def unescape(value: Column) -> Column:
    """Undo the label-value escapes ``\\\\``, ``\\"`` and ``\\n``."""
    v = F.replace(value, F.lit("\\\\"), F.lit(_NUL))
    v = F.replace(v, F.lit('\\"'), F.lit('"'))
    v = F.replace(v, F.lit("\\n"), F.lit("\n"))
    return F.replace(v, F.lit(_NUL), F.lit("\\"))


def escape(value: Column) -> Column:
    """Escape a label value for the text form (backslash first)."""
    v = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def _sorted_pairs(text: Column) -> Column:
    """The ``k="v"`` pairs of label text as ``struct<k, i, v>`` sorted by key,
    then by position ``i``; values keep their escapes."""
    keys = F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 1)
    vals = F.regexp_extract_all(text, F.lit(PAIR_PATTERN), 2)
    return F.array_sort(
        F.transform(F.arrays_zip(keys.alias("k"), vals.alias("v")),
                    lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["v"].alias("v")))
    )


def _last_per_key(pairs: Column) -> Column:
    """Of pairs sorted by key then position, the last pair of each key.

    One fold over the array; the lambda refers only to its own arguments, so
    the (regex and sort) input is evaluated once per row.
    """
    def step(acc, e):
        same_key = (F.size(acc) > 0) & (F.element_at(acc, -1)["k"] == e["k"])
        head = F.when(same_key, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return F.concat(head, F.array(e))

    return F.aggregate(pairs, F.array().cast(_PAIR_TYPE), step)


def parse_labels(text: Column) -> Column:
    """Label text to ``map<string,string>`` with unescaped values.

    A key given twice keeps its last value.
    """
    last = _last_per_key(_sorted_pairs(text))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], unescape(e["v"]))))


def format_labels(labels: Column) -> Column:
    """``map<string,string>`` to canonical text: non-empty values, keys sorted."""
    entries = F.array_sort(F.map_entries(F.map_filter(labels, lambda k, v: (v.isNotNull()) & (v != ""))))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), escape(e["value"]), F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def canonical_labels(text: Column) -> Column:
    """Stored label text to the canonical series identity text.

    Works on the escaped values directly (the stored escaping is the
    canonical one), so no map is built: pairs are sorted by key and position,
    the last pair of a repeated key is kept and empty values are dropped.
    """
    kept = F.filter(_last_per_key(_sorted_pairs(text)), lambda e: e["v"] != "")
    parts = F.transform(kept, lambda e: F.concat(e["k"], F.lit('="'), e["v"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def label_value(canonical: Column, key: str) -> Column:
    """Value of ``key`` in canonical label text, ``""`` when absent.

    Reads the text directly, so a label can be used for grouping after an
    aggregation without carrying a map column through the shuffle.
    """
    pattern = r'(?:^\{|,)' + key + r'="([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    return unescape(F.regexp_extract(canonical, pattern, 1))


def label_value_or_null(canonical: Column, key: str) -> Column:
    """Like :func:`label_value` but NULL when the label is absent or empty."""
    v = label_value(canonical, key)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def keep_labels(canonical: Column, keys: list[str]) -> Column:
    """Canonical text holding only ``keys`` (empty values dropped)."""
    if not keys:
        return F.lit("{}")
    m = F.create_map(*[x for k in keys for x in (F.lit(k), label_value(canonical, k))])
    return format_labels(m)


def drop_labels(canonical: Column, keys: list[str]) -> Column:
    """Canonical text without ``keys``."""
    m = parse_labels(canonical)
    return format_labels(F.map_filter(m, lambda k, v: ~k.isin(list(keys))))


# Largest canonical-label dictionary (text bytes) that is broadcast to every
# task; a larger one is joined with a shuffle instead.
DICTIONARY_BROADCAST_BYTES = 64 * 1024 * 1024


def canonical_label_column(
    df: DataFrame, text: str = "labels", out: str = "series", change: Callable[[Column], Column] = canonical_labels
) -> DataFrame:
    """``df`` with ``out`` holding the canonical form of the label text in ``text``,
    or what another ``change`` makes of that text.

    Canonicalising (two regex passes, a sort and a fold per row) is done once
    per distinct label text rather than once per row: a table of samples
    holds many rows per series and few distinct texts.  The dictionary of
    distinct texts is built with a map-side partial aggregation.  One small
    job measures it first; it is broadcast when its text (raw plus canonical)
    fits :data:`DICTIONARY_BROADCAST_BYTES`,
    else joined with a shuffle (adaptive execution splits a hot text's
    partition).  ``text`` is replaced by ``out`` when the names are equal,
    else dropped and ``out`` appended.
    """
    texts = df.select(F.col(text).alias("_text")).distinct()
    dictionary = texts.select("_text", change(F.col("_text")).alias("_canon"))
    size = dictionary.agg(F.coalesce(F.sum(F.octet_length("_text") + F.octet_length("_canon")), F.lit(0)).alias("n")).first()["n"]
    side = F.broadcast(dictionary) if size <= DICTIONARY_BROADCAST_BYTES else dictionary
    joined = df.join(side, df[text].eqNullSafe(side["_text"]), "left")
    if out == text:
        cols = [F.col("_canon").alias(out) if c == text else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns if c != text] + [F.col("_canon").alias(out)]
    return joined.select(*cols)
