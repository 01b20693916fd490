"""Token counts against the tokenizer libraries on whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenantcut.llm import token_counts
from tenantcut.llm.token_counts import count_tokens, pieces


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["word", "Wörter", "don't", "12", "a,", "…", "́x", "\n", "", " ", "▁", "<|endoftext|>", "слово"]
    mixed = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(200)]
    return [None, "", " ", "x" * 3000, "same text", "same text", *mixed]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, texts, name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path(name))
        expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    else:
        expected = [len(x) for x in SentencePieceProcessor(model_file=path(name)).encode([t or "" for t in texts])]
    # A column that is named like a new one gives way to it; others stay.
    rows = [(i, t, "kept", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int").repartition(3)
    found = {r.doc_id: r for r in count_tokens(docs, path(name)).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == expected
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert {r.source for r in found.values()} == {"kept"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_cut_texts_have_the_tokens_of_whole_ones(texts, name):
    count, drop_space = token_counts.text_counter(path(name)), name.endswith(".model")
    for text in filter(None, texts):
        parts = list(pieces(text, drop_space, size=20))
        assert (" " if drop_space else "").join(parts) == text
        assert sum(count(parts)) == count([text])[0]


def test_no_rows_give_no_rows(spark):
    none = spark.range(0).select("id", F.lit("x").alias("text"))
    assert count_tokens(none, path("word_bpe_49k.json")).count() == 0
