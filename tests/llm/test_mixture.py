"""Source mixing: targets, permutations and what is taken of each document."""

from collections import defaultdict

import numpy as np
import pytest

from lakeshape.llm.mixture import mix, mixture_query, permute, targets


def test_targets_reshare_the_excess():
    assert targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert targets([10, 1000, 0], [3, 1, 2], 1515, 2) == pytest.approx([20, 1495, 0])
    assert targets([], [], 0, 2) == []


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_and_inverse(n):
    out = permute(np.arange(n), n, 99)
    assert sorted(out) == list(range(n))
    assert (permute(out, n, 99, inverse=True) == np.arange(n)).all()


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [None, "a", "b", "é"][i % 4], int(rng.integers(0, 400))) for i in range(400)] + [(999, "tiny", 3), (1000, "void", 0)]
    docs = spark.createDataFrame(rows, "row long, source string, size long")
    first, again = (sorted(mix(docs.repartition(p), block_words=16, blocks_per_shard=500).collect()) for p in (2, 5))
    assert first == again and len(first) == len(rows)
    taken, wanted = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.taken
        wanted[r.source] = r.target
        assert r.taken <= 2 * r.size and r.taken == sum(p.to - p["from"] for p in r.pieces)
        for turn in (0, 1):
            places = [x for p in r.pieces if p["pass"] == turn for x in range(p["from"], p.to)]
            assert len(places) == len(set(places)) and all(0 <= x < r.size for x in places)
    for source, want in wanted.items():
        assert abs(taken[source] - want) <= 1
    # The draw holds at this size too, and every slot of an output shard is filled.
    shards = defaultdict(set)
    for r in first:
        for p in r.pieces:
            shards[p.shard].add(p.slot)
    assert len(shards) >= 16 and all(slots == set(range(len(slots))) for slots in shards.values())
    assert sum(wanted.values()) == pytest.approx(1.5 * sum(size for _, _, size in rows))


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "row long, source string, size long")).count() == 0


def test_rows_with_repeated_or_missing_ids_are_mixed_by_themselves(spark, tmp_path):
    rows = [(None if i % 3 == 0 else i % 40, "ab"[i % 2], "word " * (1 + i % 7 * 30)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got, again = (sorted(map(str, mixture_query(spark, str(tmp_path)).collect())) for _ in range(2))
    assert got == again and len(got) == len(rows)
    found = mixture_query(spark, str(tmp_path)).collect()
    assert all(r.taken <= 2 * r["size"] for r in found)
    for source_size, target in {(r.source_size, r.target) for r in found}:
        assert abs(sum(r.taken for r in found if r.source_size == source_size) - target) <= 1
