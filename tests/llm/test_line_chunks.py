"""Repeated passages go, everything else stays byte for byte."""

from __future__ import annotations

from tests.llm.conftest import documents
from tickmetrics.llm.line_chunks import remove_repeated_passages


def lines(name, count, words=9):
    return [f"{name} line {i} " + " ".join(f"{name}{i}w{k}" for k in range(words - 3)) for i in range(count)]


def test_repeated_passage_stays_once(spark):
    passage, short = lines("shared", 12), lines("short", 2)
    texts = {
        1: [*lines("a", 5), *passage, *lines("b", 3), "", *short],
        2: [*lines("c", 2), *passage, "", *lines("d", 4)],
        3: [*short, *lines("e", 6), *passage[:11], "another end"],
        4: [*lines("f", 6), "", "", *short],
        5: passage,
    }
    docs = documents(spark, [(i, "\n".join(t), "s") for i, t in texts.items()])
    got = {r["doc_id"]: (r["text"].split("\n"), r["removed_lines"]) for r in remove_repeated_passages(docs).collect()}
    assert got[1] == (texts[1], 0) and got[4] == (texts[4], 0)
    assert got[2] == ([*lines("c", 2), "", *lines("d", 4)], 12)
    assert got[5] == ([""], 12)
    # A passage cut short loses what is equal but for at most its last chunk, and nothing else.
    kept, removed = got[3]
    assert removed >= 6 and [x for x in kept if x not in passage] == [*short, *lines("e", 6), "another end"]


def test_blank_lines_inside_a_passage(spark):
    paragraphs = lines("shared", 5, words=40)
    texts = {
        1: [*lines("a", 2), *"\n\n".join(paragraphs).split("\n"), "", *lines("b", 2)],
        2: [*lines("c", 2), "", *"\n\n".join(paragraphs).split("\n"), "", *lines("d", 2)],
        3: [*"\n \r\n\n".join(paragraphs).split("\n"), *lines("e", 2)],
    }
    docs = documents(spark, [(i, "\n".join(t), "s") for i, t in texts.items()])
    got = {r["doc_id"]: (r["text"].split("\n"), r["removed_lines"]) for r in remove_repeated_passages(docs).collect()}
    assert got == {
        1: (texts[1], 0), 2: ([*lines("c", 2), "", "", *lines("d", 2)], 9), 3: (lines("e", 2), 13),
    }


def test_adjacent_passages_with_equal_counts(spark):
    texts = {}
    for i in range(0, 90, 3):
        one, two = lines(f"one{i}", 4, words=20), lines(f"two{i}", 4, words=20)
        texts |= {i: [*one, *two], i + 1: [f"start {i}", *one, f"end {i}"], i + 2: [f"begin {i}", *two, f"stop {i}"]}
    docs = documents(spark, [(i, "\n".join(t), "s") for i, t in texts.items()])
    got = {r["doc_id"]: r["text"].split("\n") for r in remove_repeated_passages(docs).collect()}
    assert got == {i: t if i % 3 == 0 else [t[0], t[-1]] for i, t in texts.items()}


def test_texts_of_very_many_lines(spark):
    # Every fourth line is new, so there are very many runs to remove.
    shared = [" ".join(f"line{i}word{k}" for k in range(20)) for i in range(20_000)]
    other = [x if i % 4 else f"other {i}" for i, x in enumerate(shared)]
    same = [f"short line {i % 50_000}" for i in range(200_000)]
    docs = documents(spark, [(1, "\n".join(shared), "s"), (2, "\n".join(other), "s"), (3, "\n".join(same), "s"), (4, "\n".join(same), "s")])
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_passages(docs).collect()}
    assert got[1] == ("\n".join(shared), 0) and got[4] == ("", 200_000)
    assert got[2] == ("\n".join(other[::4]), 15_000)


def test_odd_rows(odd_docs, no_docs):
    got = remove_repeated_passages(odd_docs)
    assert got.columns == [*odd_docs.columns, "removed_lines"]
    assert sorted(map(str, got.drop("removed_lines").collect())) == sorted(map(str, odd_docs.collect()))
    again = remove_repeated_passages(got)
    assert again.columns == got.columns and again.count() == got.count()
    assert remove_repeated_passages(no_docs).count() == 0
