"""Token ids of whole columns of texts, for tokenizers that mark word ends and drop white space.

Arrow cuts a column into stretches without white space and numbers the
distinct ones, only these are encoded, and NumPy lays their ids end to end in
the order of the texts.  Nothing is remembered from one column to the next.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from gridledger.llm.tokenizers import TokenizerFile

# Marks after a word of letters; word splitting always ends the word before them.
TAIL_MARKS = "!),.:;?"
is_plain = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Stretches encoded in one call of the library.
STRETCHES_A_CALL = 1 << 12
# Stretches whose ids are laid out together.
LAID_STRETCHES = 1 << 17


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ..`` of every run, laid end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def laid_out(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids laid end to end, and the list that each belongs to."""
    counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=counts.sum()), np.repeat(np.arange(len(found)), counts)


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Consecutive texts of bounded size together, which bounds a task's memory; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + block_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


class ColumnEncoder:
    """Encodes columns of texts with the same ids as the tokenizer gives for each whole text."""

    # Bytes of text whose distinct words are encoded together.
    block_bytes = 1 << 24

    def __init__(self, file: TokenizerFile):
        model = json.loads(file.content)["model"]
        if not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer must mark word ends")
        self.tokenizer = Tokenizer.from_str(file.content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Lower-case words of Latin letters need no normalising and no splitting, only their bytes spelled out.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

    def plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words of Latin letters laid end to end, and the word that each belongs to."""
        found = self.plain.encode(" ".join(words), add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32), np.array(found.word_ids, dtype=np.int64)

    def other_ids(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for all other stretches, with special tokens, marks and letters of any kind."""
        found = self.tokenizer.encode(" ".join(stretches), add_special_tokens=False)
        ends = np.cumsum([len(s) + 1 for s in stretches])
        return np.array(found.ids, dtype=np.uint32), np.searchsorted(ends, [start for start, _ in found.offsets], side="right")

    def _encode_distinct(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct stretches laid end to end, and where each one's ids start and how many they are."""
        plain: dict[str, int] = {}
        other: dict[str, int] = {}
        parts, n_parts = [], np.ones(len(stretches), dtype=np.int64)
        for at, stretch in enumerate(stretches):
            word = stretch.rstrip(TAIL_MARKS)
            if is_plain(word):
                parts.append(plain.setdefault(word.lower(), len(plain)))
                if len(word) == len(stretch):
                    continue
                n_parts[at], stretch = 2, stretch[len(word):]
            parts.append(-1 - other.setdefault(stretch, len(other)))
        ids, owners = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for encode, units, offset in ((self.plain_ids, list(plain), 0), (self.other_ids, list(other), len(plain))):
            for start in range(0, len(units), STRETCHES_A_CALL):
                some, own = encode(units[start:start + STRETCHES_A_CALL])
                ids.append(some)
                owners.append(own + start + offset)
        flat, counts = np.concatenate(ids), np.bincount(np.concatenate(owners), minlength=len(plain) + len(other))
        unit = np.array(parts, dtype=np.int64)
        unit = np.where(unit < 0, len(plain) - 1 - unit, unit)
        starts = np.cumsum(counts) - counts
        total = np.add.reduceat(counts[unit], np.cumsum(n_parts) - n_parts) if len(unit) else counts[:0]
        return flat[spread(starts[unit], counts[unit])], np.cumsum(total) - total, total

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For consecutive texts: which they are, their ids laid end to end, and the number of ids of each; a NULL text has none."""
        for block in text_blocks(texts, self.block_bytes):
            cut = pc.ascii_split_whitespace(texts[block].fill_null(""))
            distinct = cut.flatten().dictionary_encode()
            bounds = np.r_[0, np.cumsum(pc.list_value_length(cut).to_numpy())]
            del cut
            flat, starts, counts = self._encode_distinct(distinct.dictionary.to_pylist())
            chosen = distinct.indices.to_numpy()
            # Ids take several times the room of their text while they are laid out, so a few texts are done at a time.
            first = 0
            while first < len(bounds) - 1:
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + LAID_STRETCHES, side="right")) - 1)
                some = chosen[bounds[first]:bounds[last]]
                before = np.r_[0, np.cumsum(counts[some])]
                yield (slice(block.start + first, block.start + last), flat[spread(starts[some], counts[some])],
                       np.diff(before[bounds[first:last + 1] - bounds[first]]))
                first = last
            del distinct, chosen
            pa.default_memory_pool().release_unused()
