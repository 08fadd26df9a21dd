"""Shards of nearly equal bytes, on rows built here."""

import pytest
from pyspark.sql import functions as F

from lakeshape.llm.sharding import place, shards_query, write_shards


def loads(placed):
    return {r.shard: r for r in placed.groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"),
        F.count_distinct("slot").alias("slots")).collect()}


def test_a_hot_key_is_split_and_small_groups_stay_together(spark):
    # A third of the rows share one key; the others come in pairs.  One row in fifty is long, many are empty.
    rows = spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 77 ELSE xxhash64(id div 6, id % 3) END AS k",
        "CASE WHEN id % 50 = 0 THEN 900 WHEN id % 2 = 0 THEN 0 ELSE 20 + id % 7 END AS size", "1 AS shard", "2 AS _range")
    placed = place(rows, "size", F.col("k"), shards=8).cache()
    assert placed.columns == ["id", "k", "size", "_range", "shard", "slot"]
    assert placed.count() == 9000 and placed.select("id").distinct().count() == 9000
    held = loads(placed)
    mean = sum(r["size"] for r in held.values()) / 8
    assert sorted(held) == list(range(8))
    assert all(abs(r["size"] - mean) < 0.1 * mean and (r.low, r.high, r.slots) == (0, r.n - 1, r.n) for r in held.values())
    spread = placed.groupBy("k").agg(F.count_distinct("shard").alias("shards"))
    assert spread.where("k = 77").first().shards >= 2
    assert spread.where("k <> 77 AND shards > 1").count() == 0


def test_reruns_agree_and_layout_does_not_matter(spark):
    rows = spark.range(500).selectExpr("id", "id % 40 AS k", "id % 13 AS size")
    first, again = (sorted(place(rows.repartition(n), "size", F.col("k"), shards=5).collect()) for n in (1, 6))
    assert [r.shard for r in first] == [r.shard for r in again] and first == again


@pytest.mark.parametrize("rows, shards", [([], 4), ([(None, None)] * 5, 4), ([(1, 3)] * 6 + [(None, 0), (2, None)], 3), ([(1, 10**9), (2, 1)], 16)])
def test_empty_null_repeated_and_single_rows(spark, rows, shards):
    placed = place(spark.createDataFrame(rows, "k long, size long"), "size", F.col("k"), shards)
    got = placed.collect()
    assert sorted(((r.k, r["size"]) for r in got), key=str) == sorted(rows, key=str)
    for shard in {r.shard for r in got}:
        assert 0 <= shard < shards and sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_written_shards_hold_every_row_in_order(spark, tmp_dir):
    docs = spark.range(300).selectExpr("id", "repeat('word ', int(id % 9)) AS text")
    placed = place(docs.withColumn("size", F.length("text")), "size", F.xxhash64("text"), shards=3)
    write_shards(placed, f"{tmp_dir}/shards")
    back = spark.read.parquet(f"{tmp_dir}/shards")
    assert sorted(back.select(*placed.columns).collect()) == sorted(placed.collect())


def test_documents_query(spark, lake_mid):
    placed = shards_query(spark, lake_mid).cache()
    docs = spark.read.parquet(f"{lake_mid}/documents.parquet").selectExpr(
        "doc_id", "coalesce(octet_length(text), 0) + 1L AS size", "crc32(cast(coalesce(text, '') AS binary)) AS text_crc32")
    assert sorted(placed.select("doc_id", "size", "text_crc32").collect()) == sorted(docs.collect())
    held, largest = loads(placed), placed.agg(F.max("size")).first()[0]
    mean = sum(r["size"] for r in held.values()) / 16
    assert all(abs(r["size"] - mean) <= largest and r.slots == r.high + 1 == r.n for r in held.values())
