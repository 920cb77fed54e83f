"""Rearrange documents so that a model learns to fill in what is missing between two parts.

A text is cut at two code points.  In UTF-8 their places are known only after all
that is before them has been read, so texts are counted by chunks: a rolling hash
over the bytes ends them, which gives passages that documents share the same
chunks.  A task remembers each chunk's count by its content.  The running total
of the counts leads to the chunk of a cut, and only that one is looked into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
#: Bytes that the rolling hash covers, and the least and greatest length of a chunk; most have about 512.
WINDOW, LEAST, MOST = 16, 64, 1 << 16
BLOCK = 1 << 20
REMEMBERED_BYTES = 32 << 20
RESULT = "chars long, form string, prefix_chars long, middle_chars long, output string"

_GEAR = np.random.default_rng(16).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; what is more than a window away has no influence, but for the least and greatest length."""
    ends, last = [], 0
    for start in range(0, len(data), BLOCK):
        begin = max(0, start - WINDOW + 1)
        gears = _GEAR[np.frombuffer(data, dtype=np.uint8, count=min(len(data), start + BLOCK) - begin, offset=begin)]
        rolled = gears.copy()
        for age in range(1, min(WINDOW, len(gears))):
            rolled[age:] += gears[:-age] << np.uint32(age)
        for end in (np.flatnonzero(rolled[start - begin :] >> np.uint32(23) == 0) + start + 1).tolist():
            while end - last > MOST:
                last += MOST
                ends.append(last)
            if end - last >= LEAST:
                last = end
                ends.append(last)
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def _begins(chunk: bytes) -> np.ndarray:
    """Where code points begin; one that a chunk's end divides belongs to the chunk in which it begins."""
    return np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) & 0xC0 != 0x80)


class ChunkCounts:
    """Code points that begin in each chunk seen, found again by the chunk's whole content."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0

    def count(self, chunk: bytes) -> int:
        found = self.known.get(chunk)
        if found is None:
            found = len(_begins(chunk))
            if self.held > REMEMBERED_BYTES:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def totals(self, data: bytes) -> tuple[list[int], np.ndarray]:
        """The chunks' ends and the number of code points up to each."""
        ends = chunk_ends(data)
        return ends, np.cumsum([self.count(data[a:b]) for a, b in zip([0, *ends], ends)], dtype=np.int64)


def byte_place(data: bytes, ends: list[int], totals: np.ndarray, chars: int) -> int:
    """The byte at which the code point number ``chars`` (from 0) begins, or the end."""
    i = int(np.searchsorted(totals, chars, side="right"))
    if i == len(ends):
        return len(data)
    begin, before = (ends[i - 1], int(totals[i - 1])) if i else (0, 0)
    return begin + int(_begins(data[begin : ends[i]])[chars - before])


def _rearrange(rate: int, suffix_first: int, markers: tuple[str, str, str]):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def one(memory: ChunkCounts, text: str, draws: tuple[int, int, int, int]) -> tuple:
        data = text.encode()
        ends, totals = memory.totals(data)
        n = int(totals[-1]) if ends else 0
        if not n or any(m in data for m in (prefix_mark, suffix_mark, middle_mark)) or draws[2] % 100 >= rate:
            return n, "plain", None, None, text
        first, second = sorted(x % (n + 1) for x in draws[:2])
        a, b = (byte_place(data, ends, totals, x) for x in (first, second))
        prefix, middle, suffix = data[:a], data[a:b], data[b:]
        if draws[3] % 100 < suffix_first:
            form, parts = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
        else:
            form, parts = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
        return n, form, first, second - first, b"".join(parts).decode()

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        memory = ChunkCounts()
        for text, *draws in batches:
            rows = [one(memory, t, d) for t, *d in zip(text, *draws)]
            found = pd.DataFrame(rows, columns=["chars", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"chars": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return run


def fill_in_middle(
    docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: str = "1", markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """``docs`` with ``fim``: ``chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 texts ``rate`` are rearranged, of these ``suffix_first`` in a hundred with
    the suffix in front (form ``spm``, otherwise ``psm``).  The draws follow from
    ``seed`` and ``doc_id`` alone (a null id is like an empty one), so reruns agree.
    The rest stays as it is (``plain``, without counts of parts), and so do empty
    texts, null ones (then empty) and those that hold a marker.  An earlier column
    ``fim`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rearranged = F.pandas_udf(_rearrange(rate, suffix_first, markers), RESULT)
    return docs.withColumn("fim", rearranged(F.coalesce(docs["text"], F.lit("")), *draws))


def restored(form: Column, output: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``output`` was made; its parts hold no marker, so each is found where it stands."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )
