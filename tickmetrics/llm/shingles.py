"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than space and the controls 0x09-0x0D, with A-Z
lower-cased.  A word's hash is a polynomial over random byte values, taken from
running sums, so the cost is a few array passes over the bytes whatever the
number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes handled at once; longer texts are handled on their own.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20260302)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (wraps modulo 2**64)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text (one more entry than texts)."""
    joined = b"\n".join(texts).translate(_LOWER) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def _chunks(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield texts[first:]


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingle hashes of each text, in order.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    for part in _chunks(texts):
        words, first = word_hashes(part)
        rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for i in range(width):
            rolled += words[i : i + len(rolled)] * _WORD_FACTORS[i]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                ordered = np.sort(rolled[a : b - width + 1])
                yield ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
            elif b > a:
                with np.errstate(over="ignore"):
                    yield mix(np.array([(words[a:b] * _WORD_FACTORS[: b - a]).sum() + np.uint64(b - a)]))
            else:
                yield np.zeros(0, dtype=np.uint64)
