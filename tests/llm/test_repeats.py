"""Suffix arrays and repeat removal against plain search."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lakeshape.llm.repeats import without_repeats
from lakeshape.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(150):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint16)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text, 100).tolist() == order
        shared = common_prefixes(text, np.array(order), 25)
        for a, b in zip(order, order[1:], strict=False):
            n = 0
            while n < 25 and max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


def plain(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[at:at + length] for _, t in texts for at in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for at in range(len(t) - length + 1):
            if seen[t[at:at + length]] > 1:
                gone[at:at + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize(("length", "shard"), [(20, 1_500_000), (20, 150), (200, 1_500_000)])
def test_matches_plain_search(spark, length, shard):
    rng = random.Random(length)

    def text(n):
        return "".join(rng.choices("abcdé \0", k=n))

    passages = [text(rng.randint(length // 2, 3 * length)) for _ in range(6)]
    texts = [None, "", "a" * (length - 1), "b" * (length + 1), "ab" * length, "c" * 3000]
    for _ in range(60):
        parts = [text(rng.randint(0, 400)) for _ in range(3)]
        texts.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages) + parts[2])
    texts += texts[-3:] + [texts[-1]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ranges", "2 AS text_key")
    assert sorted(map(tuple, without_repeats(docs, length, shard).collect())) == plain(rows, length)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
