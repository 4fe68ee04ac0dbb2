"""Token counts and ids against the tokenizers library on whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from gridledger.llm import bpe, token_counts

# Made up: white space of all kinds, special tokens inside text, combining marks, marks next to letters, and a long text.
TEXTS = [None, "", "  ", "<|endoftext|>x<|startoftext|> a<|endoftext|>", "a\x1cb! \x1c!\x85c d e　f\x0b g", "don't CAN'T 'll 123. ́a é,",
         "ΑΣ ΑΣ. İ ß K 日本語テスト \U0001f600‍\U0001f600 x y", "''s !!  \n\n\t x\n", "a\r\nb\x00c\x0cd (word). word, word", "so on " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate([*TEXTS, TEXTS[5]])), "doc_id long, text string").selectExpr("*", "1 as content", "2 as n_tokens")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_decoded_text(docs):
    whole = library("word_bpe_49k.json")
    found = {r.doc_id: r for r in bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()}
    for at, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert found[at].token_ids == ids
        assert found[at].decoded == whole.decode(ids, skip_special_tokens=False)


def test_counts_and_cache(docs, spark, tmp_path):
    whole, cache = library("byte_bpe_50k.json"), str(tmp_path / "counts")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = {at: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for at, t in enumerate([*TEXTS, TEXTS[5]])}
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found.collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})  # the second run adds nothing
    more = spark.createDataFrame([(1, "a new text"), (2, TEXTS[5])], "doc_id long, text string")
    assert token_counts.count_tokens(more, path, cache).count() == 2
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
