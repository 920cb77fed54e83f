"""Odd documents that every operator on texts must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, line string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with the other columns of a document table and some of clashing names."""
    return spark.createDataFrame(
        [(i, text, "en", source, None if text is None else len(text), "x", None, "y") for i, text, source in rows], SCHEMA
    )


# Made-up texts: nothing, blanks, few words, one very long word, many words, repeated rows and ids.
ODD_ROWS = [
    (0, None, "a"), (1, "", "a"), (2, " \n\t \n", None), (3, "one", "a"), (4, "one", "b"), (5, "w" * 200_000, "a"),
    (6, "long text of many words " * 20_000, "a"), (7, "repeated row", None), (7, "repeated row", None),
    (8, "one id", "b"), (8, "and two texts", "b"), (None, "no id", "b"), (None, None, None), (9, "naïve — ünïcode 🙂 \x00", "ö"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, ODD_ROWS).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
