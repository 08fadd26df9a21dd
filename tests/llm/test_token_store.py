"""Token stores: exact round trips, keyed access and perfect hashing."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakeshape.llm.perfect_hash import PerfectHash
from lakeshape.llm.token_store import TokenShard, TokenStore, default_tokenizer, read_token_store, write_token_store

ROWS = [
    (7, "It's 12 o'clock, ÉCOLE!  x²"), (3, None), (5, ""), (-4, "naïve café\ttab　wide é ß ẞ ½"),
    (7, "again"), (7, "It's 12 o'clock, ÉCOLE!  x²"), (None, "no key"), (9, "word " * 50_000), (8, "<|endoftext|> a"),
]


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(default_tokenizer()), 0, []
    # Rows without a key come last.
    for _, key, text in sorted((k is None, k or 0, t or "") for k, t in rows):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        out.append((key if key or (0, text) in rows else None, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return out


def test_round_trip(spark, tmp_dir):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS shard")
    for size in (1 << 25, 10):
        path = os.path.join(tmp_dir, str(size))
        manifest = write_token_store(docs.repartition(3), path, default_tokenizer(), shard_tokens=size)
        assert manifest.count() >= (1 if size > 10 else 2)
        got = sorted((tuple(r) for r in read_token_store(spark, path).collect()), key=lambda r: r[1])
        assert got == expected(ROWS)


def test_keyed_access(spark, tmp_dir):
    docs = spark.createDataFrame(ROWS[:6], "doc_id long, text string").coalesce(1)
    row = write_token_store(docs, tmp_dir + "/s", default_tokenizer(), shard_tokens=10**9).orderBy("first_key").collect()
    shards = [TokenShard(tmp_dir + "/s", r.shard, r.width) for r in row]
    found = {key: [s.ids(i).tolist() for s in shards for i in s.records(key)] for key in (7, 5, 3, 6)}
    assert found[5] == found[3] == [[1]] and found[6] == []
    assert len(found[7]) == 3 and found[7][0] == found[7][1] != found[7][2]


def test_lookup_finds_the_shard(spark, tmp_dir):
    docs = spark.range(0, 3000, 3).selectExpr("id AS doc_id", "concat('text ', id) AS text").repartition(4)
    write_token_store(docs.unionAll(docs.where("doc_id = 300")), tmp_dir + "/s", default_tokenizer(), shard_tokens=500)
    store, tokenizer = TokenStore(spark, tmp_dir + "/s"), Tokenizer.from_file(default_tokenizer())
    assert len(store.shards) > 5
    for key, times in ((0, 1), (300, 2), (2997, 1), (1, 0), (-5, 0), (10**12, 0)):
        ids = [*tokenizer.encode(f"text {key}", add_special_tokens=False).ids, 1]
        assert [found.tolist() for found in store.documents(key)] == [ids] * times


def test_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_store(docs, tmp_dir + "/none", default_tokenizer()).count() == 0
    assert read_token_store(spark, tmp_dir + "/none").count() == 0


def test_perfect_hash():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(-2**62, 2**62, n))
        table = PerfectHash.build(keys)
        assert sorted(table.lookup(keys)) == list(range(len(keys)))
        others = np.setdiff1d(rng.integers(-2**62, 2**62, 5000), keys)
        assert (table.lookup(others) >= 0).mean() < 0.001
