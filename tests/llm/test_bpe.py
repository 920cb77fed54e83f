"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tickmetrics.llm.bpe import encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_equal_the_library(spark, tokenizer):
    rng = random.Random(2)
    # Made-up texts of letters, digits, spaces, contractions, other scripts and added tokens.
    pieces = ["the", "'ll", "'S", " ", "  ", "\n", "\t", "42", "né", "日本", "🙂", " ", " ", "_", "!!", "x" * 120, "аб", "<|endoftext|>", "\x00"]
    texts = [None, "", " ", "a", "ab" * 3000, *["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(400)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_documents(rows, PATH).collect():
        want = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == want, texts[r["doc_id"]]
        assert r["decoded"] == (texts[r["doc_id"]] or "")


def test_odd_rows(odd_docs, no_docs):
    got = sorted((str(r["doc_id"]), r["decoded"]) for r in encode_documents(odd_docs, PATH).collect())
    assert got == sorted((str(r["doc_id"]), r["text"] or "") for r in odd_docs.collect())
    assert encode_documents(no_docs, PATH).count() == 0
