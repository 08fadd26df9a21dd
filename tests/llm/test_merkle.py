"""Merkle proofs against a tree built by hand; digests of made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeshape.llm.merkle import manifest_query, prove, row_digest


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves, fanout):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][at:at + fanout]) for at in range(0, len(levels[-1]), fanout)])
    return levels


def expected(rows, fanout):
    """``rows``: (group, key, leaf, presented); every tuple that ``prove`` should return."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [tree([r[2] for r in own], fanout) for own in groups.values()]
    top = tree([t[-1][0] for t in trees], fanout)
    out = []
    for no, (own, levels) in enumerate(zip(groups.values(), trees, strict=True)):
        for at, (_, key, leaf, presented) in enumerate(own):
            siblings, folded = [], presented
            for each, place in ((levels, at), (top, no)):
                for level in each[:-1]:
                    start = place - place % fanout
                    left, right = level[start:place], level[place + 1:start + fanout]
                    siblings += left + right
                    folded, place = digest([*left, folded, *right]), place // fanout
            out.append((key, leaf, levels[-1][0], top[-1][0], digest(siblings), folded))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout, block", [(2, 4096), (2, 4), (2, 1), (3, 9), (4, 5)])
def test_proofs_of_groups_of_every_size(spark, fanout, block):
    sizes = {None: 1, "a": 2, "b": 3, "é": 37, "hot": 130, "": 5}
    rows = [(g, key, digest([str(g), str(key)]), digest(["changed"]) if key % 7 == 3 else digest([str(g), str(key)]))
            for g, n in sizes.items() for key in range(n)]
    rows += [("a", None, digest(["x"]), digest(["x"])), ("b", 1, digest(["b", "1"]), digest(["b", "1"]))]  # no key; a repeated row
    df = spark.createDataFrame(rows, "lang string, place long, leaf string, presented string").withColumn("root", F.lit("clash"))
    got = prove(df, "lang", "place", fanout, block)
    assert got.columns == ["place", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, fanout)


def test_empty_table_and_single_row(spark):
    one = spark.createDataFrame([("g", 5, "aa", "aa")], "g string, k long, leaf string, presented string")
    assert [tuple(r) for r in prove(one, "g", "k").collect()] == [(5, "aa", "aa", "aa", digest([]), "aa")]
    assert prove(one.limit(0), "g", "k").count() == 0


def test_row_digest_keeps_fields_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("é", "")], "x string, y string")
    got = [r[0] for r in df.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest(["2:ab1:c"]), digest(["1:a2:bc"]), digest(["-1:-"]), digest(["2:é0:"])]


def test_changed_documents_fail_and_no_others(spark, lake_mid):
    docs = spark.read.parquet(f"{lake_mid}/documents.parquet")
    got = manifest_query(spark, lake_mid).join(docs, "doc_id").selectExpr(
        "verified", "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 0 AND n_chars IS NOT NULL AS changed")
    counts = {(r.verified, r.changed): r["count"] for r in got.groupBy("verified", "changed").count().collect()}
    assert set(counts) == {(True, False), (False, True)} and sum(counts.values()) == docs.count()
