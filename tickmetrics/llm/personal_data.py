"""Find personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Every kind has a pattern, a test that a match must pass (the Luhn sum of card
numbers, the remainder modulo 97 of bank accounts, ranges of numbers) and a score.
Words nearby that speak of such data raise the score; kinds whose pattern alone
says little reach the threshold only with them.

All of it is Spark expressions over one row, without a shuffle.  Places come from
the text between the matches, so the work grows with the length of a text and not
with the number of matches times that length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import running_totals, with_value

SPAN = "array<struct<start:long,kind_no:int,kind:string,end:long,score:double>>"
#: Code points on either side of a match in which words count, up to the neighbouring match.
NEARBY = 40
CONTEXT_BONUS = 0.4


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(least, most)


def card_number(text: Column) -> Column:
    """14 to 19 digits whose Luhn sum is right."""
    return _digit_count(14, 19)(text) & F.call_function("luhn_check", _digits(text))


def bank_account(text: Column) -> Column:
    """An international bank account number: the remainder modulo 97 is 1, with the first four characters last."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def social_security_number(text: Column) -> Column:
    """No group is all zeros, and numbers from 666 and 900 on were never given out."""
    return text.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$")


@dataclass(frozen=True)
class Kind:
    """What to look for; ``words`` are those that make a match likelier.

    Only texts that hold ``sign`` are searched.  Patterns begin with the character
    that is rarest and look back from there, start only where no earlier start could
    match, and never step back, so a long run of letters or digits is read once.
    """

    name: str
    sign: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str


KINDS = (
    Kind(
        "email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.lit(True), 0.9, "e?-?mail|contact|kontakt|correo|courriel",
    ),
    Kind(
        "ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|adresse|host|login|client",
    ),
    Kind(
        "card", "", r"[0-9](?:[\x20-]?[0-9]){13,}+", card_number, 0.8, "card|credit|visa|mastercard|karte|carte|tarjeta",
    ),
    Kind(
        "phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(10, 15), 0.7, "tel|phone|call|mobile|fax|telefon|handy|teléfono",
    ),
    Kind(
        "bank_account", "",
        r"[A-Z][A-Z][0-9][0-9](?<![A-Za-z0-9].{4})(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        bank_account, 0.9, "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "social_security", "-", r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?<![0-9-].{11})(?![0-9-])",
        social_security_number, 0.3, "ssn|social security",
    ),
    Kind(
        "birth_date", "", r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9./-])",
        lambda text: F.lit(True), 0.2, "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
)


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """The confirmed matches of one kind, each with its place and score."""

    def score(before: Column, after: Column) -> Column:
        near = F.concat(F.right(before, F.lit(NEARBY)), F.lit("\n"), F.left(after, F.lit(NEARBY)))
        # ``(?U)``: letters of all languages make words.
        told = near.rlike(rf"(?iU)\b(?:{kind.words})\b")
        return F.when(told, min(1.0, kind.score + CONTEXT_BONUS)).otherwise(kind.score)

    def placed(hits: Column) -> Column:
        return with_value(F.split(text, kind.pattern, -1), lambda gaps: with_value(
            running_totals(F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.length(g) + F.length(h))),
            lambda ends: F.transform(
                F.filter(F.transform(hits, lambda h, i: F.struct(h.alias("h"), i.alias("i"))), lambda x: kind.confirm(x["h"])),
                lambda x: F.struct(
                    (ends[x["i"]] - F.length(x["h"])).alias("start"), F.lit(number).alias("kind_no"), F.lit(kind.name).alias("kind"),
                    ends[x["i"]].alias("end"), score(gaps[x["i"]], gaps[x["i"] + 1]).alias("score"),
                ),
            ),
        ))

    found = F.when(text.contains(kind.sign), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(F.array())
    return with_value(found, lambda hits: F.when(F.size(hits) > 0, placed(hits).cast(SPAN)).otherwise(F.array().cast(SPAN)))


def find_personal_data(docs: DataFrame, least_score: float = 0.5, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``personal_data``: the spans found in ``text``, by start and then in the order of ``kinds``.

    A span has ``kind``, ``start`` and ``end`` (code points from 0, the end not
    included) and ``score``.  Matches of one kind never overlap, those of
    different kinds may.  Null and empty texts have none.  Rows stay as they are,
    repeated ones too; an earlier column ``personal_data`` is replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    every = F.concat(*[_spans(text, kind, i) for i, kind in enumerate(kinds)])
    return docs.withColumn("personal_data", F.array_sort(F.filter(every, lambda s: s["score"] >= least_score)))
