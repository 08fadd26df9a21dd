"""Hashes of words and word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lakeshape.llm.perfect_hash import mix

# How each byte counts: A-Z lower-cased, separators as a space.
SPACED_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if 0x09 <= b <= 0x0D else b for b in range(256))
LETTER_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = mix(np.arange(256, dtype=np.uint64), 3)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            def powers(base: int) -> np.ndarray:
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps)
            cls.up, cls.down = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        return cls.up[:n], cls.down[:n]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > _CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def word_hashes(texts: list[bytes], words: bytes = SPACED_WORDS) -> Iterator[np.ndarray]:
    """64-bit hashes of the words of each text, in order."""
    for chunk in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(chunk).translate(words) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff((data != 0x20).view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = Powers.upto(len(data))
        sums = np.cumsum(_BYTES[data] * up)
        hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts], 0)
        bounds = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in chunk)]))
        yield from np.split(hashes, bounds[1:-1])


def shingle_hashes(texts: list[bytes], size: int, words: bytes = SPACED_WORDS) -> Iterator[np.ndarray]:
    """64-bit hashes of every run of ``size`` words of each text, in order.

    A text with fewer words gives its whole sequence as one; without words, none.
    """
    for hashes in word_hashes(texts, words):
        run = min(size, len(hashes))
        if not run:
            yield hashes
            continue
        total = np.zeros(len(hashes) - run + 1, np.uint64)
        for at in range(run):
            total = (total + hashes[at:len(hashes) - run + 1 + at]) * np.uint64(0xD6E8FEB86659FD93)
        yield mix(total, run)
