"""Nearest neighbours against exact search."""

import numpy as np

from lakeshape.llm.nearest import nearest


def exact(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows
            if i is not None and v and None not in v and len(v) == 16 and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, q in good:
        if i % 5 == 0:
            near = sorted(((-float((v * q).sum()), j) for j, v in good if j != i))[:k]
            out[i] = [j for _, j in near]
    return out


def test_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 16)).round(3)
    vectors[100:140] = vectors[7]  # forty equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (705, [0.0] * 16), (710, [float("nan")] * 16), (715, [1.0, None] + [0.0] * 14),
             (720, [1.0] * 3), (None, [1.0] * 16), (725, [float("inf")] + [0.0] * 15), (730, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "2 AS score")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    for per_shard in (10_000, 90):
        got = {}
        for r in nearest(df, df.where("vec_id % 5 = 0"), k=8, vectors_per_shard=per_shard).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        want = exact(rows, 8)
        assert got.keys() == want.keys()
        assert np.mean([len(set(got[q]) & set(want[q])) / 8 for q in want]) >= 0.98


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 4.0)]
    assert nearest(df.limit(0), df).count() == 0
    assert nearest(df, df.limit(0)).count() == 0
