"""Similarity components against all pairs."""

import random

import pytest

from lakeshape.llm import similar
from lakeshape.operators.components import components
from lakeshape.llm.similar import similar_texts


def plain(rows, size, percent):
    def words(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")

    sets = []
    for _, text in rows:
        w = [x for x in words(text) if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[max(top(i), top(j))] = min(top(i), top(j))
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 3000)])
def test_components_match_all_pairs(spark, size, percent, block):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(900)]
    line = " ".join(vocabulary[:12])
    texts = [None, "", " \t", "one", "One two", "one two", "a b c", line, line + " x"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + rng.choice(["", "", " " + line]))
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True)) + [(20_000, texts[-1]), (20_001, texts[-1].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS component_id")
    got = similar_texts(docs, size, percent, block_shingles=block).collect()
    assert sorted(map(tuple, got)) == plain(rows, size, percent)


@pytest.mark.parametrize("own_words", [(14, 20), (0, 24)])
def test_pages_of_one_template_meet_in_bounded_blocks(spark, monkeypatch, own_words):
    rng = random.Random(7)
    template = [f"t{i}" for i in range(202)]
    pages = [template + [f"p{i}_{j}" for j in range(rng.randint(*own_words))] for i in range(300)]
    # Parts that a few pages share: alike enough to meet, not always to link.
    pages += [template + [f"s{rng.randrange(4)}_{j}" for j in range(rng.randint(*own_words))] for _ in range(60)]
    rows = [(i, " ".join(page)) for i, page in enumerate(pages)]
    largest, link = [], similar._link

    def watched(docs, visits, size, percent):
        largest.extend(r["count"] for r in visits.distinct().groupBy("hub", "block").count().collect())
        return link(docs, visits, size, percent)

    monkeypatch.setattr(similar, "_link", watched)
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90, block_shingles=4000).collect()
    assert sorted(map(tuple, got)) == plain(rows, 3, 90)
    # A block holds about 20 pages and up to twice SHARED_MEMBERS of all blocks, or two blocks meet.
    assert max(largest, default=0) < 150


def test_no_rows(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(61)] + [(100, 100), (101, 100)]
