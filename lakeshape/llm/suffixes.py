"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

Everything runs on whole arrays: a bucket of suffixes that start with one symbol
induces the places of their predecessors at once.  Order is exact for the first
``depth`` symbols, which is all that a search for repeats of that length needs.
"""

from __future__ import annotations

import numpy as np

from lakeshape.llm.shingles import Powers

SYMBOLS = 257


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = np.append(text[change] < text[change + 1], False)
    return rises[np.searchsorted(change, np.arange(len(text)))]


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    order = np.empty(len(text), np.int64)
    first = text[seeds]
    seed_starts = np.searchsorted(first, np.arange(SYMBOLS + 1))

    def put(found: np.ndarray, wanted: bool, ends: np.ndarray, step: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols, before = symbols[by_symbol], before[by_symbol]
        counts = np.bincount(symbols, minlength=SYMBOLS)
        rank = np.arange(len(before)) - (np.cumsum(counts) - counts)[symbols]
        order[ends[symbols] + step * rank] = before
        ends += step * counts

    heads, tails = starts[:-1].copy(), starts[1:] - 1
    # The last suffix has no successor that would induce it; it is the smallest of its bucket.
    order[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    for symbol in range(SYMBOLS):
        done = starts[symbol]
        while done < heads[symbol]:
            done, at = heads[symbol], done
            put(order[at:done].copy(), False, heads, 1)
        put(seeds[seed_starts[symbol]:seed_starts[symbol + 1]], False, heads, 1)
    for symbol in reversed(range(SYMBOLS)):
        done = starts[symbol + 1] - 1
        while done > tails[symbol]:
            done, at = tails[symbol], done
            put(order[done + 1:at + 1][::-1].copy(), True, tails, -1)
        put(order[starts[symbol]:heads[symbol]][::-1].copy(), True, tails, -1)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (values below ``SYMBOLS``) ordered by their first ``depth`` symbols at least."""
    smaller = smaller_types(text)
    starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=SYMBOLS))))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, starts, leftmost)
    # One induction orders the substrings between leftmost-smaller places ...
    order = _induce(text, smaller, starts, leftmost[np.argsort(text[leftmost], kind="stable")])
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    sorted_lms = order[number[order] >= 0]
    lengths = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1])[number[sorted_lms]]
    prints = Prints(text).of(sorted_lms, lengths)
    fresh = np.concatenate(([True], (lengths[1:] != lengths[:-1]) | (prints[1:] != prints[:-1])))
    ranks = np.empty(len(leftmost), np.int64)
    ranks[number[sorted_lms]] = np.cumsum(fresh)
    # ... whose ranks, doubled over the shorter string of those places, order the places themselves.
    span = 1
    while span < depth and ranks.max() < len(ranks):
        keys = ranks * (len(ranks) + 1) + np.concatenate((ranks[span:], np.zeros(min(span, len(ranks)), np.int64)))
        by_key = np.argsort(keys, kind="stable")
        fresh = np.concatenate(([True], keys[by_key][1:] != keys[by_key][:-1]))
        ranks[by_key] = np.cumsum(fresh)
        span *= 2
    return _induce(text, smaller, starts, leftmost[np.argsort(ranks, kind="stable")])



class Prints:
    """Fingerprints of any substring of a text, equal for equal ones."""

    def __init__(self, text: np.ndarray):
        up, self.down = Powers.upto(len(text) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:-1])))

    def of(self, at: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + lengths] - self.sums[at]) * self.down[at]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """For every place, the symbols it shares with its predecessor in ``order``, counted up to ``most``.

    The result is permuted: it is in text order.  Places outside ``wanted`` get
    zero.  Fingerprints of blocks of halving length find each length in a few steps.
    """
    prints = Prints(text)
    pairs = np.arange(1, len(order)) if wanted is None else np.flatnonzero(wanted[order[1:]]) + 1
    a, b = order[pairs], order[pairs - 1]
    shared = np.zeros(len(a), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        fits = np.flatnonzero((np.maximum(a, b) + step <= len(text)) & (shared + step <= most))
        same = fits[prints.of(a[fits], step) == prints.of(b[fits], step)]
        a[same] += step
        b[same] += step
        shared[same] += step
        step >>= 1
    permuted = np.zeros(len(text), np.int64)
    permuted[order[pairs]] = shared
    return permuted
