"""Fast exact encoding of texts with a word-level BPE tokenizer file."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# Lower-case letters among the characters of _PLAIN.
_LETTERS = "a-zß-öø-ÿ"
# Texts of these characters alone need no Unicode normalization, and Python's
# classes agree with the tokenizer's on every one of them.
_PLAIN = re.compile(r"[\t\n\r -~¡-©«-±´¶-¸»¿-ÿ]*")
# The split that the tokenizer file declares, over those characters.
_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+"
_DECLARED_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CACHED_WORDS = 150_000


class TextEncoder:
    """Token ids of texts, as packed little-endian integers.

    Words repeat, so each distinct word goes through the tokenizer's BPE model
    once per worker (at most ``_CACHED_WORDS`` are remembered).  Texts outside
    the plain character set, texts that may hold a special token's string, and
    tokenizer files with another split are encoded whole by the tokenizer.
    """

    def __init__(self, tokenizer_file: str, dtype: str):
        import json
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype(dtype)
        parts = (json.loads(self.tokenizer.to_str()).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = parts[0].get("pattern") == {"Regex": _DECLARED_SPLIT}
        self.split = re.compile(_SPLIT).findall
        self.words: dict[str, bytes] = {}
        self.alphabet = _byte_alphabet()

    def _learn(self, words: set[str]) -> None:
        if len(self.words) + len(words) > _CACHED_WORDS:
            self.words.clear()
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
            self.words[word] = np.array([t.id for t in tokenize(symbols)], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if self.by_word and "<|" not in text and _PLAIN.fullmatch(text):
            words = self.split(text.lower())
            try:
                return b"".join(map(self.words.__getitem__, words))
            except KeyError:
                # After a reset every word of this text is needed again.
                self._learn(set(words).difference(self.words))
                self._learn(set(words).difference(self.words))
                return b"".join(map(self.words.__getitem__, words))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()


def _byte_alphabet() -> dict[int, str]:
    """The printable stand-ins of byte-level BPE: printable bytes as themselves, others from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, dtype: str) -> TextEncoder:
    """One encoder per worker process, so its word cache serves all its tasks."""
    return TextEncoder(tokenizer_file, dtype)
