"""Cuts a table into shards of nearly equal bytes with sampled splitters.

Rows are ordered by a key.  A size-weighted sample of keys gives boundaries at
its quantiles; every row is dealt to the range that holds its key; ranges that
turn out too full are subdivided.  The ranges, in order, then fill the shards.
Rows with equal keys stay together, unless they alone overfill a range.

Everything here is a DataFrame expression: no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.session import lake_table, staged

SHARDS = 16
RANGES_PER_SHARD = 64
# Keys sampled for each range: enough that few ranges come out above twice their share.
SAMPLES_PER_RANGE = 24
_HASH_SPAN = 1 << 62


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie at or below ``key``, by binary search."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    at_bound = F.array(*[F.lit(b).cast("long") for b in bounds])
    # Beyond the last bound F.get gives null, so the search stays below it.
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda at, step: F.when(key >= F.get(at_bound, at + step - 1), at + step).otherwise(at))


def _splitters(rows: DataFrame, weight: Column, ranges: int) -> list[int]:
    """At most ``2 * ranges`` boundaries at the quantiles of a weighted sample of keys.

    A row is drawn with a chance in proportion to its weight, told by a hash of
    the row; one heavier than a whole draw counts for its full weight.  A key that
    fills more than a range is a boundary twice over: it then has a range of its own.
    """
    draws = weight * ranges * SAMPLES_PER_RANGE
    drawn = rows.select("_key", draws.alias("draws"), F.pmod("_row", F.lit(_HASH_SPAN)).alias("luck")).where(
        F.col("luck") < F.col("draws") * _HASH_SPAN)
    upto = F.sum(F.greatest("draws", F.lit(1.0))).over(Window.orderBy("_key", "luck"))
    everything = F.sum(F.greatest("draws", F.lit(1.0))).over(Window.partitionBy())
    # The sample is bounded by its rate, whatever the table's size.
    quantile = F.floor(upto * ranges / (everything + 1))
    picked = (drawn.select("_key", quantile.alias("quantile")).groupBy("quantile").agg(F.min("_key").alias("_key"))
              .groupBy("_key").count().collect())
    return sorted({r._key for r in picked} | {r._key + 1 for r in picked if r["count"] > 1 and r._key < 2**63 - 1})


def place(rows: DataFrame, size: str, key: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``size`` names a column of non-negative weights (null counts as 0), by which
    shards come out nearly equal; ``key`` is a BIGINT by which rows are ordered
    (null first).  A shard departs from its share by less than a few hundredths, or by one
    row or group of rows with equal keys where that is larger.  Rows alike in all columns
    stay together.  An empty table gives an empty one; columns called ``shard``
    and ``slot`` are replaced.  The rows are written once to the shared folder, so
    pass only the columns to keep.
    """
    kept = rows.drop("shard", "slot")
    own = kept.columns
    sized = F.coalesce(F.col(size), F.lit(0)).cast("double")
    stored = staged(kept.select(
        F.struct(*own).alias("_columns"), sized.alias("_size"), F.coalesce(key, F.lit(-2**63)).alias("_key"),
        F.xxhash64(F.lit(29), *own).alias("_row")), "to-shard")
    whole = stored.agg(F.sum("_size").alias("size"), F.count("*").alias("n")).first()
    # Half by size and half by rows: many short rows also fill a range.
    total = whole["size"] or 1.0
    weight = (F.col("_size") / F.lit(total) + F.lit(1.0 / max(1, whole["n"]))) / 2
    ranges = shards * RANGES_PER_SHARD
    dealt = stored.withColumn("_range", _range_of(F.col("_key"), _splitters(stored, weight, ranges)))

    # One row per range, then one per piece: both bounded by the number of ranges.
    load = dealt.groupBy("_range").agg(
        F.sum(weight).alias("load"), (F.min("_key") == F.max("_key")).alias("one_key"))
    over = load.where(F.col("load") * ranges >= 2).select(
        "_range", F.ceil(F.col("load") * ranges).alias("_parts"), "one_key")
    # Where one key fills the range its rows are spread, else its keys are.
    spread = F.when(F.col("one_key"), F.col("_row")).otherwise(F.xxhash64(F.lit(31), "_key"))
    dealt = dealt.join(F.broadcast(over), "_range", "left").withColumn(
        "_part", F.coalesce(F.pmod(spread, "_parts"), F.lit(0))).drop("_parts", "one_key")

    pieces = dealt.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
    in_order = Window.orderBy("_range", "_part")
    middle = F.sum("size").over(in_order) - F.col("size") / 2
    pieces = pieces.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    within = Window.partitionBy("shard").orderBy("_range", "_part")
    pieces = pieces.select("_range", "_part", "shard", (F.sum("n").over(within) - F.col("n")).alias("_before"))

    at = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_key", "_row"))
    return (dealt.withColumn("_at", at).join(F.broadcast(pieces), ["_range", "_part"])
            .select("_columns.*", "shard", (F.col("_before") + F.col("_at") - 1).alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one Parquet folder per shard, each file in slot order."""
    placed.hint("rebalance", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shards_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold nearly equal bytes of text, copies of a text side by side."""
    text = F.col("text")
    docs = lake_table(spark, lake_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("copies"))
    return place(docs, "size", F.col("copies")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
