"""BPE encoding by forced boundaries.

Two neighbouring bytes that stand next to each other in no token of the
vocabulary can never be merged, so a token must end between them.  Cutting
words at these places leaves short fragments that are encoded independently and
concatenated, with the same ids as encoding the whole text.  White space, which
no token holds, is such a cut as well, so each distinct word of a block is encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.models import BPE

from gridledger.llm.tokenizers import TokenizerFile
from gridledger.llm.word_columns import ColumnEncoder, laid_out


class FragmentEncoder(ColumnEncoder):
    """Encodes columns of texts, cutting each word wherever no token can span two bytes."""

    block_bytes = 1 << 23

    def __init__(self, file: TokenizerFile):
        super().__init__(file)
        parts = json.loads(file.content)
        self.special = [t["content"] for t in parts["added_tokens"]]
        vocab, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self.inner, self.last = BPE(vocab, merges), self.tokenizer.model
        spelled = [t.removesuffix(end) for t in vocab if t not in self.special]
        self.joined = {t[i:i + 2] for t in spelled for i in range(len(t) - 1)}

    def fragments(self, spelled: str) -> list[str]:
        """Cut a word, spelled with one character per byte, wherever no token can span two bytes."""
        if self.joined.issuperset(map(add, spelled, spelled[1:])):
            return [spelled]
        cuts = [i for i in range(1, len(spelled)) if spelled[i - 1:i + 1] not in self.joined]
        return [spelled[a:b] for a, b in zip([0, *cuts], [*cuts, len(spelled)], strict=True)]

    def encode_piece(self, spelled: str) -> list[int]:
        """Ids of one word as the tokenizer splits them off, fragment by fragment; only the last ends a word."""
        *inner, last = self.fragments(spelled)
        return [t.id for f in inner for t in self.inner.tokenize(f)] + [t.id for t in self.last.tokenize(last)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of stretches of text without white space, normalised and split together."""
        whole = lambda w: self.tokenizer.encode(w, add_special_tokens=False).ids
        text = " ".join(words)
        if any(s in text for s in self.special):
            plain = [w for w in words if not any(s in w for s in self.special)]
            ids = dict(zip(plain, self.encode_words(plain), strict=True)) if plain else {}
            return [ids[w] if w in ids else whole(w) for w in words]
        normal = self.tokenizer.normalizer.normalize_str(text)
        ends = list(accumulate(len(w) + 1 for w in normal.split(" ")))
        if len(ends) != len(words):  # the normaliser made or removed white space inside a word
            return [whole(w) for w in words]
        found, word = [[] for _ in ends], 0
        for spelled, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            while start >= ends[word]:
                word += 1
            found[word] += self.encode_piece(spelled)
        return found

    def plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spelled = self.plain.pre_tokenizer.pre_tokenize_str(" ".join(words))
        return laid_out([self.encode_piece(w) for w, _ in spelled])

    def other_ids(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return laid_out(self.encode_words(stretches))

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs(doc_id, text)``.

    ``token_ids`` are those of the tokenizer's library without added special
    tokens and ``decoded`` is the text they decode to.  A NULL or empty text has
    no ids and decodes to an empty text.  Repeated rows are all returned, an
    empty table gives no rows and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(shared.value)  # gone with the task, so that idle workers hold no vocabulary
        for batch in batches:
            for part, ids, counts in encoder.encode(batch.column(1)):
                offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in pairwise(offsets.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.ListArray.from_arrays(offsets, ids.astype(np.int32)), pa.array(decoded, pa.string())],
                    names=["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded string")
