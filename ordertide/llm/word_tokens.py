"""Whole-text encoding with the ``tokenizers`` library, remembering words.

The vocabulary drops white space and folds case, so a text's ids are its
words' ids in a row. Each worker encodes a spelling once and reuses its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words are remembered up to about this much memory, then forgotten together.
REMEMBERED_BYTES = 1 << 28
# Control characters that str.split() takes for white space but the vocabulary
# does not, and the first characters of special tokens.
_UNSAFE = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
# A full stop or comma beside other punctuation, with which it forms one word.
_MARK_IN_RUN = re.compile(r"[.,](?:[^a-z0-9\sß-öø-ÿ]|(?<=[^a-z0-9\sß-öø-ÿ][.,]))")
_is_plain = re.compile("[a-zß-öø-ÿ]+").fullmatch


class WordTokens:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {i: spell(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; folded Latin-1 letters alone need only the merges."""
        plain, other = [], []
        for word in words:
            (plain if _is_plain(word) else other).append(word)
        merge = self._tokenizer.model.tokenize
        for word in plain:
            spelled = word if word.isascii() else word.translate(self._spelling)
            self._known[word] = array("I", [t.id for t in merge(spelled)]).tobytes()
        self._known.update(zip(other, self._encode(other)))
        self._known_bytes += sum(250 + 4 * len(w) + len(self._known[w]) for w in words)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(mark in text for mark in _UNSAFE):
            return self._encode([text])[0]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            pass
        else:
            # Latin-1 letters fold one by one, and a full stop or comma after a
            # letter or digit is a word of its own.
            text = text.lower()
            if not _MARK_IN_RUN.search(text):
                text = text.replace(",", " , ").replace(".", " . ")
        words = text.split()
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in known}
            if self._known_bytes > REMEMBERED_BYTES:
                known.clear()
                self._known_bytes = 0
                new = set(words)
            self._learn(list(new))
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The worker's encoder for a vocabulary file, shared by its tasks."""
    return WordTokens(tokenizer_file)
