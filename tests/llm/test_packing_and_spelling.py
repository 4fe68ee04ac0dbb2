"""Packed sequences against the tokenizers library, and spelling variants against all pairs of words."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm import bpe, packing, spelling, word_columns
from gridledger.llm.tokenizers import TokenizerFile

# Made up: white space of all kinds, special tokens inside text, combining marks, marks next to letters, and long texts.
TEXTS = [None, "", "  ", "<|endoftext|>x<|startoftext|> a<|endoftext|>", "a\x1cb! \x1c!\x85c d e　f\x0b g", "don't CAN'T 'll 123. ́a é,",
         "ΑΣ ΑΣ. İ ß K 日本語テスト \U0001f600‍\U0001f600 x y", "''s !!  \n\n\t x\n", "a\r\nb\x00c\x0cd (word). Word, word?!", "so on " * 3_000]


@pytest.mark.parametrize("length", [16, 2048])
def test_every_token_is_packed_once(spark, monkeypatch, length):
    monkeypatch.setattr(packing, "MERGED_TASKS", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = [*TEXTS, *(" ".join(f"word{i * k % 97}" for k in range(i % 50)) for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as start", "'x' as task").repartition(10)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, path, 1, length, open_windows=3).collect():
        ids = np.frombuffer(r.token_ids, dtype="<u4").tolist()
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = ids
        assert r.doc_tokens == len(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
    for at, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[at].items())), []) == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    lengths = []
    for parts in sequences.values():
        assert all(offset == sum(len(ids) for o, ids in parts.items() if o < offset) for offset in parts)
        lengths.append(sum(map(len, parts.values())))
    assert max(lengths) <= length and sum(n < length for n in lengths) <= 1
    assert packing.pack_documents(docs.limit(0), path, 1).count() == 0


@pytest.mark.parametrize("kind", [word_columns.ColumnEncoder, bpe.FragmentEncoder])
def test_columns_are_encoded_alike_in_small_blocks(monkeypatch, kind):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(kind, "block_bytes", 90)
    monkeypatch.setattr(word_columns, "LAID_STRETCHES", 5)
    monkeypatch.setattr(word_columns, "STRETCHES_A_CALL", 3)
    texts, whole, found = [*TEXTS, *TEXTS], Tokenizer.from_file(path), []
    for part, ids, counts in kind(TokenizerFile.read(path)).encode(pa.array(texts)):
        assert part.start == len(found) and part.stop - part.start == len(counts)
        found += [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_go_where_they_fit_best():
    packer = packing.Packer(10, 2)
    piece = lambda doc, n: packing.Piece(doc, 0, np.arange(n, dtype=np.uint32), n)
    assert not [w for doc, n in (("a", 6), ("b", 7), ("c", 3)) for w in packer.add(piece(doc, n)) if [p.doc for p in w] != ["b", "c"]]
    (full,) = [w for doc, n in (("d", 8), ("e", 5)) for w in packer.add(piece(doc, n))]
    assert [(p.doc, len(p.ids)) for p in full] == [("d", 8), ("e", 2)]
    assert sorted((p.doc, p.start, len(p.ids)) for w in packer.rest(merged=False) for p in w) == [("a", 0, 6), ("e", 2, 3)]


def brute_force(occurrences, least_letters, least_n, times):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= least_letters and k >= least_n}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    forms, counts = {}, {}
    for word in n:
        others = [o for o in n if near(word, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        counts[word], forms[word] = len(others), best if best and n[best] >= times * n[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n[w], counts[w], n.get(forms[w])) for w in n}


def test_a_branch_is_searched_alike_in_small_blocks(monkeypatch):
    rng = np.random.default_rng(8)
    words = sorted({"".join(rng.choice(list("abcde"), size=rng.integers(3, 7))) for _ in range(500)})
    branch = pa.table({"word": words, "n": rng.integers(2, 90, len(words)), "home": rng.random(len(words)) < 0.7})
    whole = spelling.near_words(branch)
    monkeypatch.setattr(spelling, "BLOCK_NODES", 7)
    monkeypatch.setattr(spelling, "BLOCK_PAIRS", 5)
    assert len(whole) > 100 and spelling.near_words(branch).equals(whole)


@pytest.mark.parametrize("branch_words", [1, 50, 100_000])
def test_spellings_match_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    rng = np.random.default_rng(5)
    # Made-up words: few letters, so that many are near each other, some with repeated letters or from other alphabets.
    words = ["".join(rng.choice(list("abené日\U0001f600"), p=[.3, .2, .2, .1, .1, .05, .05], size=rng.integers(2, 7))) for _ in range(400)]
    chain = ["tablet", "tabled", "fabled"]
    occurrences = [*words * 2, *words[:40] * 30, *chain[:1] * 300, *chain[1:2] * 30, *chain[2:] * 3, "a" * 40, "a" * 40, *["a" * 41] * 25, None, "once"]
    frame = spark.createDataFrame([(w,) for w in occurrences], "word string").selectExpr("*", "1 as n", "'x' as form")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(frame, 2, 2, 10).collect()}
    assert found == brute_force(occurrences, 2, 2, 10)
    assert found["fabled"][:2] == ("tabled", "tablet")
    assert spelling.group_spellings(frame.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = [(1, "Émile's WORD, naïve÷x1word ×"), (2, None), (3, ""), (4, "ab" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as word")
    found = sorted((r.doc_id, r.word) for r in spelling.letter_runs(docs, 4).where(F.length("word") < 100).collect())
    assert found == [(1, "naïve÷x"), (1, "word"), (1, "word"), (1, "Émile")]
    assert spelling.letter_runs(docs, 4).where("doc_id = 4").first().word == "ab" * 30_000
