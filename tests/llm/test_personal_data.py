"""Places of personal data against plain patterns of Python."""

from __future__ import annotations

import random
import re

from tests.llm.conftest import documents
from tickmetrics.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in twice) % 10 == 0


def confirmed(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True, "ip": all(int(x or 0) <= 255 for x in text.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [
        (m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text) if confirmed(kind, m.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(df, *kinds):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"] if s["kind"] in kinds] for r in df.collect()}


def test_places_equal_plain_patterns(spark):
    rng = random.Random(11)
    pieces = [
        "a", "Zé", "🙂", "@", ".", "-", " ", "+", "(", ")", "_", "\n", "7", "42", "255", "256", "0", "1.2.3.4", "x@y.org", "+1 (017) 555-7713",
        "4845168114407329", "4845 1681 1440 7329", "079927398713", "192.168.000.1",
    ]
    texts = {i: "".join(rng.choices(pieces, k=rng.choice([3, 12, 40]))) for i in range(3000)}
    got = spans(find_personal_data(documents(spark, [(i, t, "s") for i, t in texts.items()])), *PLAIN)
    assert got == {i: plain_spans(t) for i, t in texts.items()}
    assert {kind for found in got.values() for kind, _, _ in found} == set(PLAIN)


def test_checksums_and_words_nearby(spark):
    # Made-up data in the usual forms.
    texts = {
        1: "IBAN DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432", 2: "DE88 3704 0044 0532 0130 00",
        3: "Her SSN is 123-45-6789.", 4: "Part 123-45-6789 is sold out.", 5: "SSN 000-45-6789", 6: "born 1990-01-02", 7: "since 1990-01-02",
    }
    got = find_personal_data(documents(spark, [(i, t, "s") for i, t in texts.items()]))
    kinds = ("bank_account", "social_security", "birth_date")
    assert spans(got, *kinds) == {
        1: [("bank_account", 5, 32), ("bank_account", 36, 58)], 2: [], 3: [("social_security", 11, 22)], 4: [], 5: [],
        6: [("birth_date", 5, 15)], 7: [],
    }


def test_odd_and_long_texts(spark, odd_docs, no_docs):
    found = find_personal_data(odd_docs)
    assert found.columns == [*odd_docs.columns, "personal_data"] and found.filter("size(personal_data) > 0").count() == 0
    assert find_personal_data(found).columns == found.columns and find_personal_data(no_docs).count() == 0
    many, other = "a@b.co, 1.2.3.4\n", "9 " * 300_000
    rows = {r["doc_id"]: r["personal_data"] for r in find_personal_data(documents(spark, [(1, many * 50_000, "s"), (2, other, "s")])).collect()}
    assert rows[2] == [] and len(rows[1]) == 100_000
    assert (rows[1][-1]["start"], rows[1][-1]["end"]) == (49_999 * 16 + 8, 49_999 * 16 + 15)
