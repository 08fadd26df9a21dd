"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshape.llm.lexical import K2Treap, search, search_query

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, own), n in zip(counted, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * (75 + 25 * n * n_docs // n_terms)))
                        for t in terms(text) if own[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)] if item is not None else []
    return sorted(out)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve", "X9"]
    return [" ".join(words[min(int(rng.expovariate(0.08)), 62)] for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(n)]


@pytest.mark.parametrize("k, terms_per_pass, range_docs", [(5, 1 << 20, 8192), (3, 20, 7), (400, 1 << 20, 64)])
def test_every_document_is_ranked(spark, k, terms_per_pass, range_docs):
    docs = list(enumerate(made_up_texts(1, 250)))
    docs += [(i + 1000, docs[0][1]) for i in range(30)]  # ties
    docs += [(300, None), (301, ""), (302, " ,;!"), (None, docs[3][1]), (7, docs[7][1]), (303, "w1 " * 200_000)]
    items = list(enumerate(made_up_texts(2, 12))) + [(50, None), (51, "unknownword"), (52, "W1 w1 w2"), (None, "w1"), (53, "")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS n"),
                 spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS rank"), k, terms_per_pass, range_docs)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [r.item_id for r in search(docs, items).collect()] == ["q"]


@pytest.mark.parametrize("n_rows, n_columns", [(1, 1), (1, 50), (40, 3), (33, 70)])
def test_treap_finds_the_best_columns(n_rows, n_columns):
    rng = np.random.default_rng(n_rows)
    grid = rng.integers(1, 100, (n_rows, n_columns)) * (rng.random((n_rows, n_columns)) < 0.4)
    grid[0, 0] = 5
    rows, columns = np.nonzero(grid)
    treap = K2Treap(rows, columns, grid[rows, columns], n_rows, n_columns)
    weights = rng.integers(1, 9, n_rows)
    sums = weights @ grid
    at, found = treap.search(np.arange(n_rows), weights, 4, 1)
    least = max(1, sorted(sums)[-4:][0])
    assert dict(zip(at.tolist(), found.tolist(), strict=True)) == {c: s for c, s in enumerate(sums.tolist()) if s >= least}


def test_benchmark_query(spark, lake):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{lake}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in search_query(spark, lake).collect()) == expected(docs, items, 20)
