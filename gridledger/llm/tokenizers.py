"""Access to tokenizer files from Spark tasks, and the cuts between words that every use shares."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path
from typing import NamedTuple

# White space on which every Unicode table agrees: the separators U+001C to U+001F count as other characters.
SPACE = r"[^\S\x1c-\x1f]"
NOT_SPACE = r"[\S\x1c-\x1f]"
# Letters up to a mark or white space: word splitting always ends a word there, so the mark is looked up apart.
PLAIN_WORD = r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!#$%&*),.:;?|\s]|$)"
SPACED_WORDS = re.compile(f"{SPACE}*(?:{PLAIN_WORD}|{NOT_SPACE}+)|{SPACE}+")
# Words remembered by one Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 200_000


class TokenizerFile(NamedTuple):
    """A tokenizer's file as tasks receive it: they need not see the folder it came from."""

    kind: str
    content: bytes
    version: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        content = Path(path).read_bytes()
        return cls(Path(path).suffix, content, hashlib.sha256(content).hexdigest())


class Remembered(dict):
    """Answers for words, computed for a text's new words together and kept up to a fixed number."""

    def __init__(self, answer):
        super().__init__()
        self.answer = answer

    def learn(self, words: list[str]) -> None:
        """Make sure that every word has an answer."""
        new = [w for w in set(words) if w not in self]
        if not new:
            return
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(set(words))
        self.update(zip(new, self.answer(new), strict=True))
