"""Quality of whole texts: a small byte-level convolutional network in numpy.

A text is cut into overlapping chunks that cover all its bytes.  Learned filters
slide over each chunk and keep their largest response; the share of bytes equal
to one a few places before joins them, which shows repeated words to filters too
short to see them.  The chunks' mean goes through a logistic output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.labelled import labelled_texts

CHUNK, STRIDE = 256, 240
WIDTH, FILTERS = 5, 12
LAGS = range(2, 21)
#: Chunks that go through the filters at once; their responses fit a processor's cache.
AT_ONCE = 128


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks of a text's bytes, padded with zeros; an empty text has one of zeros."""
    count = max(1, -(-(len(text) - CHUNK + STRIDE) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + CHUNK, dtype=np.uint8)
    padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def _repeats(part: np.ndarray) -> np.ndarray:
    """Mean over lags and largest share of bytes equal to the byte one lag before."""
    used = np.maximum((part != 0).sum(axis=1), 1)
    same = np.stack([((part[:, lag:] == part[:, :-lag]) & (part[:, lag:] != 0)).sum(axis=1) for lag in LAGS])
    return np.stack([same.mean(axis=0) / used * 4, same.max(axis=0) / used], axis=1).astype(np.float32)


@dataclass
class ByteConvNet:
    """``filters[k, byte, f]``: what a byte at offset k adds to filter f."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    intercept: float

    def responses(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, and where it is."""
        span = CHUNK - WIDTH + 1
        top = np.empty((len(part), FILTERS), dtype=np.float32)
        where = np.empty((len(part), FILTERS), dtype=np.int64)
        for i in range(0, len(part), AT_ONCE):
            some = part[i : i + AT_ONCE]
            total = self.filters[0][some[:, :span]]
            for k in range(1, WIDTH):
                total += self.filters[k][some[:, k : k + span]]
            where[i : i + AT_ONCE] = at = total.argmax(axis=1)
            top[i : i + AT_ONCE] = np.take_along_axis(total, at[:, None], axis=1)[:, 0]
        return np.maximum(top + self.bias, 0), where

    def score(self, texts: Sequence[str]) -> np.ndarray:
        cut = [chunks(t.encode("utf-8", "replace")) for t in texts]
        starts = np.cumsum([0, *map(len, cut)])[:-1]
        bytes_ = np.concatenate(cut)
        features = np.concatenate([self.responses(bytes_)[0], _repeats(bytes_)], axis=1)
        logit = np.add.reduceat(features @ self.output, starts) / [len(c) for c in cut] + self.intercept
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -50, 50)))


def fit(texts: Sequence[str], labels: np.ndarray, epochs: int = 12, chunks_a_text: int = 8, rate: float = 0.02) -> ByteConvNet:
    """Fit by Adam on up to ``chunks_a_text`` chunks of each text.

    Both labels weigh their share of the rows.  Without both, every text gets
    the share of label 1.
    """
    rng = np.random.default_rng(7)
    n1, n = labels.sum(), len(labels)
    prior = float(np.log((n1 + 0.5) / (n - n1 + 0.5)))
    weights = [
        rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, dtype=np.float32),
        rng.normal(0, 0.3, FILTERS + 2).astype(np.float32), np.array([prior], dtype=np.float32),
    ]
    if not n1 or n1 == n:
        weights[2][:] = 0
        return ByteConvNet(*weights[:3], prior)
    cut = []
    for text in texts:
        own = chunks(text.encode("utf-8", "replace"))
        cut.append(own[np.sort(rng.permutation(len(own))[:chunks_a_text])])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(n)
        for i in range(0, n, 64):
            rows = order[i : i + 64]
            net = ByteConvNet(*weights[:3], float(weights[3][0]))
            part, sizes = np.concatenate([cut[r] for r in rows]), np.array([len(cut[r]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            top, where = net.responses(part)
            features = np.concatenate([top, _repeats(part)], axis=1)
            means = np.stack([np.bincount(owner, f, len(rows)) for f in features.T], axis=1) / sizes[:, None]
            off = 1 / (1 + np.exp(-np.clip(means @ net.output + net.intercept, -50, 50))) - labels[rows]
            to_top = (off / sizes)[owner][:, None] * net.output[:FILTERS] * (top > 0) / len(rows)
            to_filters = np.zeros_like(weights[0])
            for k in range(WIDTH):
                seen = part[np.arange(len(part))[:, None], where + k]
                np.add.at(to_filters[k], (seen, np.arange(FILTERS)[None, :]), to_top)
            slopes = [to_filters, to_top.sum(axis=0), off @ means / len(rows) + 1e-4 * net.output, np.array([off.mean()])]
            step += 1
            for w, slope, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return ByteConvNet(*weights[:3], float(weights[3][0]))


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> ByteConvNet:
    """Fit on at most ``max_rows`` rows of ``labels(doc_id, quality)`` joined with ``docs``."""
    return fit(*labelled_texts(docs, labels, "quality", max_rows))


def quality_score(text: Column, model: ByteConvNet) -> Column:
    """Probability (0 to 1) that a whole text is good; null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [model.score(texts[i : i + 64]) for i in range(0, len(texts), 64)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))
