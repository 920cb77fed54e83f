"""Both text classifiers on held-out made-up texts."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import documents
from tickmetrics.llm import quality, toxicity

WORDS = ["stone", "river", "quiet", "walked", "toward", "morning", "garden", "letter", "under", "bright", "seldom", "carried"]
# Made-up insults that stand for toxic language in these tests.
INSULTS = ["blorfhead", "snivelrat", "gruntwipe"]


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Toxic texts hold one to three insults; poor ones repeat few words."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        text = prose(rng, rng.randrange(30, 150)) if good else " ".join([prose(rng, 2)] * rng.randrange(10, 60))
        words = text.split()
        for _ in range(rng.randrange(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "s"))
        labels.append((i, good, toxic))
    labels += [(3, None, None), (None, 1, 1), (5000, 1, 0), labels[7]]
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label, model_of, score_of", [
    ("toxic", toxicity.toxicity_model, toxicity.toxicity_score), ("quality", quality.quality_model, quality.quality_score),
])
def test_held_out_accuracy(labelled, odd_docs, no_docs, label, model_of, score_of):
    docs, labels = labelled
    model = model_of(docs, labels.filter("doc_id % 4 <> 0"))
    rows = docs.withColumn("score", score_of(docs["text"], model)).join(labels, "doc_id").filter(f"doc_id % 4 = 0 and {label} is not null")
    right = [(r["score"] >= 0.5) == bool(r[label]) for r in rows.collect()]
    assert len(right) == 225 and sum(right) / len(right) >= 0.95
    odd = odd_docs.select("text", score_of(odd_docs["text"], model).alias("score")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert len({r["score"] for r in odd if not r["text"]}) == 1
    assert no_docs.select(score_of(no_docs["text"], model)).count() == 0


def test_without_both_labels(labelled):
    docs, labels = labelled
    for some in (labels.filter("doc_id < 0"), labels.filter("toxic = 0 and quality = 1")):
        assert len(set(toxicity_scores(docs, some))) == len(set(quality_scores(docs, some))) == 1


def toxicity_scores(docs, labels):
    return [r[0] for r in docs.limit(20).select(toxicity.toxicity_score(docs["text"], toxicity.toxicity_model(docs, labels))).collect()]


def quality_scores(docs, labels):
    return [r[0] for r in docs.limit(20).select(quality.quality_score(docs["text"], quality.quality_model(docs, labels))).collect()]


def test_toxic_texts_go(labelled):
    docs, labels = labelled
    left = {r["doc_id"] for r in toxicity.without_toxic(docs, labels).collect()}
    bad = {r["doc_id"] for r in labels.filter("toxic = 1").collect()}
    assert len(left & bad) <= 0.05 * len(bad) and len(left - bad) >= 0.97 * (900 - len(bad))
