"""Byte-level BPE encoding and decoding of whole texts.

A word's part boundaries and the ranks of its adjacent pairs lie in two short
lists.  The least rank is found by scanning, its boundary is deleted, and the two
neighbouring ranks are looked up again: for words of a few bytes that is faster
than any queue.  Long runs, where repeated scans would take quadratic time, keep
the ranks in a heap and merge in the same order.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer words use the heap.
SHORT_BYTES = 96
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000
_NONE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        letters, ids = byte_letters(), told["model"]["vocab"]
        added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.tokens |= {i: content.encode() for content, i in added.items()}
        self.byte_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, (a, b) in enumerate(told["model"]["merges"]):
            self.merges[ids[a], ids[b]] = rank, ids[a + b]
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.known: dict[str, bytes] = {}

    def _rank(self, parts: list[int], i: int) -> int:
        return self.merges.get((parts[i], parts[i + 1]), (_NONE,))[0] if 0 <= i < len(parts) - 1 else _NONE

    def _short(self, parts: list[int]) -> list[int]:
        ranks = [self._rank(parts, i) for i in range(len(parts) - 1)]
        while ranks and (least := min(ranks)) < _NONE:
            i = ranks.index(least)
            parts[i : i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self._rank(parts, i - 1)
            if i < len(ranks):
                ranks[i] = self._rank(parts, i)
        return parts

    def _long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (fresh := (parts[a], parts[b])) in self.merges:
                    heapq.heappush(heap, (self.merges[fresh][0], a, fresh))
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> list[int]:
        parts = [self.byte_ids[b] for b in word.encode()]
        return self._short(parts) if len(parts) <= SHORT_BYTES else self._long(parts)

    def _words(self, text: str) -> Iterator[bytes]:
        """The ids of each word of a text without added tokens, packed as 32-bit integers."""
        known = self.known
        for word in WORD.findall(text):
            packed = known.get(word)
            if packed is None:
                packed = np.array(self.encode_word(word), dtype=np.int32).tobytes()
                if len(word) <= SHORT_BYTES:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = packed
            yield packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of added tokens in it become those tokens."""
        if self.special is None or not any(t in text for t in self.added):
            return np.frombuffer(b"".join(self._words(text)), dtype=np.int32)
        parts = []
        for piece in self.special.split(text):
            one = self.added.get(piece)
            parts += self._words(piece) if one is None else [np.int32(one).tobytes()]
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _coder(vocabulary: str) -> ByteBpe:
    """One coder for all tasks of a Python worker, so that words stay known."""
    return ByteBpe(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str, rows_at_once: int = 200) -> DataFrame:
    """Encode every ``text`` and decode its ids again.

    Returns ``doc_id``, ``ids`` array<int> and ``decoded``, one row for each row
    of ``docs``; a null text counts as empty and has no ids.  The vocabulary, of
    a few MB whatever the data, is sent to every executor once.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(at, rows_at_once)
                ids = [coder.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([coder.decode(i) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
