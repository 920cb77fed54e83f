"""The corpus pipeline's stages on made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS, documents
from tests.llm.test_classifiers import INSULTS, WORDS


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, rows, labels = random.Random(9), [(i, t, s) for i, t, s in ODD_ROWS if i is None or i < 8], []
    for i in range(100, 500):
        words = rng.choices(WORDS, k=80)
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(80)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), rng.choice("ab")))
        labels.append((i, 1, int(toxic)))
    rows += [(600 + i, rows[-1 - i][1] + " end", "a") for i in range(5)]
    root = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).drop("id", "key", "line").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        docs = after.cache()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    toxic = {i for i in range(100, 500) if i % 4 == 0}
    assert len(kept[0] & toxic) <= 3 and len(kept[0] & set(range(100, 500))) >= 297
    copies = {600 + i: 499 - i for i in range(5)}
    assert not any(copy in kept[2] and original in kept[2] for copy, original in copies.items())
    assert kept[2] >= kept[1] - set(copies) - {4}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert tokens.count() == docs.count() and tokens.filter("n_tokens <> size(ids)").count() == 0


def test_empty_tables(spark, tmp_path, tables):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
