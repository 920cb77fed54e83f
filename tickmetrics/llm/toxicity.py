"""Toxicity of whole texts: a linear classifier over character n-grams scaled by log-count ratios.

Each hashed n-gram counts once per text.  It is scaled by the naive Bayes ratio
of its smoothed frequencies in toxic and other texts, and a logistic regression
learns one weight per n-gram on top.  N-grams whose difference between the
classes could be chance are left out, so a very long text doesn't gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.labelled import labelled_texts

LENGTHS = (4, 5)
BITS = 20
CHUNK_CHARS = 1 << 19
_FACTORS = np.random.default_rng(4).integers(1, 2**63, max(LENGTHS), dtype=np.uint64) | np.uint64(1)


def ngram_features(texts: Sequence[str], wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its distinct n-gram buckets, or only those that ``wanted`` marks.

    Letters are lower-cased.  Many short texts are hashed in one pass.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_CHARS):
            size += len(texts[last]) + 1
            last += 1
        lowered = [t.lower() for t in texts[first:last]]
        chars = np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        ends = np.cumsum([len(t) + 1 for t in lowered])
        found: list[list[np.ndarray]] = [[] for _ in lowered]
        for n in LENGTHS:
            count = max(len(chars) - n + 1, 0)
            rolled = np.zeros(count, dtype=np.uint64)
            for i in range(n):
                rolled += chars[i : i + count] * _FACTORS[i]
            bucket = ((rolled ^ (rolled >> np.uint64(29))) * _FACTORS[0] >> np.uint64(64 - BITS)).astype(np.int64)
            at = np.arange(count) if wanted is None else np.flatnonzero(wanted[bucket])
            owner = np.searchsorted(ends, at, side="right")
            inside = at + n < ends[owner]
            at, owner = at[inside], owner[inside]
            cuts = np.searchsorted(owner, np.arange(len(lowered) + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                found[k].append(bucket[at[cuts[k] : cuts[k + 1]]])
        for k, parts in enumerate(found):
            yield first + k, np.unique(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.int64)
        first = last


@dataclass
class NgramClassifier:
    """Weights of the n-gram buckets that matter, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: Sequence[str], table: np.ndarray) -> np.ndarray:
        logit = np.full(len(texts), self.intercept)
        for k, buckets in ngram_features(texts, table != 0):
            logit[k] += table[buckets].sum()
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))

    def table(self) -> np.ndarray:
        out = np.zeros(1 << BITS)
        out[self.buckets] = self.weights
        return out


def fit(texts: Sequence[str], labels: np.ndarray, least_z: float = 5.0, l2: float = 0.02, steps: int = 400) -> NgramClassifier:
    """Fit on labelled texts; without both labels every text gets the share of label 1."""
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    prior = float(np.log((n1 + 0.5) / (n0 + 0.5)))
    nothing = NgramClassifier(np.zeros(0, dtype=np.int64), np.zeros(0), prior)
    if not n1 or not n0:
        return nothing
    with1, with0 = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for k, buckets in ngram_features(texts):
        (with1 if labels[k] else with0)[buckets] += 1
    share = (with1 + with0) / len(labels)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
    buckets = np.flatnonzero(np.abs(with1 / n1 - with0 / n0) > least_z * spread)
    if not len(buckets):
        return nothing
    ratio = np.log((with1[buckets] + 1) / (n1 + 2)) - np.log((with0[buckets] + 1) / (n0 + 2))

    place = np.full(1 << BITS, -1)
    place[buckets] = np.arange(len(buckets))
    sets = [place[found] for _, found in ngram_features(texts, place >= 0)]
    column, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    scaled = ratio[column]
    # Logistic regression by Nesterov's gradient steps; the step follows from the largest row.
    norm = np.bincount(row, scaled**2, len(labels))
    rate = 1 / (0.25 * (np.mean(norm) * 4 + 1) + l2)
    w, b, w_ahead, b_ahead = np.zeros(len(buckets)), prior, np.zeros(len(buckets)), prior
    for step in range(steps):
        logit = b_ahead + np.bincount(row, scaled * w_ahead[column], len(labels))
        off = 1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels
        w_next = w_ahead - rate * (np.bincount(column, scaled * off[row], len(buckets)) / len(labels) + l2 / len(labels) * w_ahead)
        b_next = b_ahead - rate * off.mean()
        push = step / (step + 3)
        w_ahead, b_ahead = w_next + push * (w_next - w), b_next + push * (b_next - b)
        w, b = w_next, b_next
    return NgramClassifier(buckets, w * ratio, float(b))


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> NgramClassifier:
    """Fit on at most ``max_rows`` rows of ``labels(doc_id, toxic)`` joined with ``docs``."""
    return fit(*labelled_texts(docs, labels, "toxic", max_rows))


def toxicity_score(text: Column, model: NgramClassifier) -> Column:
    """Probability (0 to 1) that a whole text is toxic; null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for batch in batches:
            yield pd.Series(model.score(batch.fillna("").tolist(), table))

    return score(F.coalesce(text, F.lit("")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    return docs.filter(toxicity_score(F.col("text"), toxicity_model(docs, labels)) < threshold)
