"""Mixes sources to target weights, block by block.

The words of a source form one long row, cut into blocks of fixed length.  Each
output shard draws how many blocks it takes of each source; a source's n-th
slot takes the block that a pseudorandom permutation of its block numbers gives
for n.  A further pass over a source uses another permutation, so no block is
taken a third time before all were taken twice.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.staging import bound_batches, shielded
from lakeshape.session import lake_table, staged

BLOCK_WORDS = 128
# Output shards hold this many blocks at most, and a mix has at least so many of them.
BLOCKS_PER_SHARD = 1 << 20
LEAST_SHARDS = 16
WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
TOTAL_SHARE = 1.5  # words the mix takes, as a share of all words
MOST_REPEATS = 2
_DOCS_PER_BUCKET = 2_000
_SLOTS_PER_TASK = 50_000
# Sources whose few figures are sent to every task; with more of them they are joined by a shuffle.
MOST_BROADCAST_SOURCES = 100_000
_SLOTS = ("source_no int, shard int, pass int, first long, slots long, blocks long, seed long, cut long, cut_slot long, "
          "place long, shard_slots long, shard_seed long")


def word_count(text: str) -> Column:
    """Runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Words per source by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    out = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size]
    left = min(total, most * sum(sizes))
    while open_sources:
        share = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if share * weights[i] >= most * sizes[i]]
        for i in full or open_sources:
            out[i] = float(most * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return out


def permute(index: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1: a four-round Feistel network, walked until inside the range."""
    half = max(1, ((max(n - 1, 1)).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def scramble(x: np.ndarray, turn: int) -> np.ndarray:
        x = (x + np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) & mask

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for turn in reversed(range(4)) if inverse else range(4):
            if inverse:
                left, right = right ^ scramble(left, turn), left
            else:
                left, right = right, left ^ scramble(right, turn)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(index, np.int64).astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _slot_plan(sizes: list[int], wanted: list[float], block_words: int, per_shard: int, seed: int) -> list[tuple]:
    """Runs of slots of each source, pass and output shard, as rows of ``_SLOTS``.

    A source's last slot is cut so that its words meet the target.  Shards draw
    their source counts multinomially from the slots left, so that totals hold.
    """
    slots, cuts = [], []
    for no, (size, want) in enumerate(zip(sizes, wanted, strict=True)):
        blocks, want = -(-size // block_words), round(want)
        short = blocks * block_words - size  # words that the last block lacks
        tails = [p * blocks + int(permute(np.array([blocks - 1]), blocks, _seed(seed, no, p), inverse=True)[0])
                 for p in range(MOST_REPEATS + 1)] if blocks else []

        def words(n: int, tails=tails, short=short) -> int:
            return n * block_words - short * sum(t < n for t in tails)

        n = want // block_words
        while n < len(tails) * blocks and words(n) < want:
            n += 1
        slots.append(n)
        cuts.append(words(n) - want)
    left, rng, plan = np.array(slots, np.int64), np.random.default_rng(seed), []
    per_shard = max(1, min(per_shard, -(-int(left.sum()) // LEAST_SHARDS)))
    for shard in range(-(-int(left.sum()) // per_shard)):
        rest = int(left.sum())
        drawn = left if rest <= per_shard else np.minimum(rng.multinomial(per_shard, left / rest), left)
        for no in np.flatnonzero(drawn):
            at, end = slots[no] - int(left[no]), slots[no] - int(left[no] - drawn[no])
            blocks = -(-sizes[no] // block_words)
            while at < end:
                turn = at // blocks
                upto = min(end, (turn + 1) * blocks)
                plan.append((int(no), shard, turn, at - turn * blocks, upto - at, blocks, _seed(seed, no, turn),
                             cuts[no], slots[no] - 1 - turn * blocks))
                at = upto
        left = left - drawn
    # Draws limited by what a source has left may leave some slots over.
    return _placed(plan if not left.any() else plan + _rest(plan, left, slots, sizes, cuts, block_words, seed), seed)


def _placed(plan: list[tuple], seed: int) -> list[tuple]:
    """The runs with their places in their shard, the shard's number of slots and the seed that shuffles them."""
    filled: dict[int, int] = {}
    places = []
    for run in plan:
        places.append(filled.get(run[1], 0))
        filled[run[1]] = places[-1] + run[4]
    return [(*run, place, filled[run[1]], _seed(seed, run[1], -1)) for run, place in zip(plan, places, strict=True)]


def _rest(plan: list[tuple], left: np.ndarray, slots: list[int], sizes: list[int], cuts: list[int],
          block_words: int, seed: int) -> list[tuple]:
    shard, out = 1 + max((row[1] for row in plan), default=-1), []
    for no in np.flatnonzero(left):
        blocks = -(-sizes[no] // block_words)
        for turn in range(MOST_REPEATS + 1):
            at, upto = max(slots[no] - int(left[no]), turn * blocks), min(slots[no], (turn + 1) * blocks)
            if at < upto:
                out.append((int(no), shard, turn, at - turn * blocks, upto - at, blocks, _seed(seed, no, turn),
                            cuts[no], slots[no] - 1 - turn * blocks))
    return out


def _seed(seed: int, source: int, turn: int) -> int:
    return zlib.crc32(f"{seed}:{source}:{turn}".encode())


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, blocks_per_shard: int = BLOCKS_PER_SHARD,
        seed: int = 17) -> DataFrame:
    """What a mix takes of each document; ``docs`` needs ``row`` (unique), ``source`` and ``size`` (words).

    Returns ``docs`` with ``source_size``, ``target`` (words wanted of the
    source), ``taken`` (words taken, repeats counted) and ``pieces``: array of
    (pass, from, to, shard, slot), the word ranges taken and the slot of the output
    shard that each goes to; a shard's slots hold its sources in random order.  Sources come by code point,
    null last, with the weights of ``WEIGHTS`` in turn.  Documents without words
    give nothing; the same rows give the same mix.  ``docs`` is read several
    times, so pass a stored table.
    """
    spark = docs.sparkSession
    # One row per source.
    sources = sorted(docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect(),
                     key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in sources]
    weights = [float(WEIGHTS[i % len(WEIGHTS)]) for i in range(len(sources))]
    wanted = targets(sizes, weights, TOTAL_SHARE * sum(sizes), MOST_REPEATS)
    facts = spark.createDataFrame(
        [(i, r.source, size, want) for i, (r, size, want) in enumerate(zip(sources, sizes, wanted, strict=True))],
        "source_no int, source string, source_size long, target double")
    sent = F.broadcast if len(sources) <= MOST_BROADCAST_SOURCES else lambda few: few
    rows = docs.join(sent(facts.withColumnRenamed("source", "_source")),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Places in the source's row of words: running sums within buckets, so that no task orders a whole source.
    buckets = max([1, *(-(-r.docs // _DOCS_PER_BUCKET) for r in sources)])
    placed = rows.select("row", "source_no", "size", F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"))
    upto = Window.partitionBy("source_no").orderBy("bucket")
    starts = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("base", F.sum("words").over(upto) - F.col("words")).drop("words"))
    within = Window.partitionBy("source_no", "bucket").orderBy("row")
    placed = (placed.withColumn("ahead", F.sum("size").over(within) - F.col("size"))
              .join(starts, ["source_no", "bucket"]).where("size > 0")
              .select("row", "source_no", "size", (F.col("base") + F.col("ahead")).alias("start")))
    first, last = F.col("start"), F.col("start") + F.col("size") - 1
    blocks = placed.select("*", F.explode(F.sequence(
        F.floor(first / block_words), F.floor(last / block_words))).alias("block"))

    runs = _slot_plan(sizes, wanted, block_words, blocks_per_shard, seed)
    tasks = 1 + sum(run[4] for run in runs) // _SLOTS_PER_TASK
    slots = spark.createDataFrame(runs, _SLOTS).repartition(tasks, "shard", "source_no", "pass").select(
        "source_no", "shard", "pass", "blocks", "seed", "cut", "cut_slot", "first", "place", "shard_slots", "shard_seed",
        F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("slot"))
    block_of = F.pandas_udf(_block_of, "long")
    taken = slots.select(
        "source_no", "shard", "pass", block_of("slot", "blocks", "seed").alias("block"),
        block_of(F.col("place") + F.col("slot") - F.col("first"), "shard_slots", "shard_seed").alias("place"),
        F.when(F.col("slot") == F.col("cut_slot"), F.col("cut")).otherwise(0).alias("cut"))

    # The cut words are the last ones of their block.
    block_end = F.least((F.col("block") + 1) * block_words, F.col("source_size")) - F.col("cut")
    low = F.greatest(first, F.col("block") * block_words)
    high = F.least(last + 1, block_end)
    # Spark judges the slots by the few rows they unfold from and would broadcast them.
    pieces = (blocks.join(taken.hint("merge"), ["source_no", "block"])
              .join(sent(facts.select("source_no", "source_size")), "source_no")
              .select("row", "pass", "shard", "place", (low - first).alias("from"), (high - first).alias("to"))
              .where(F.col("from") < F.col("to"))
              .groupBy("row").agg(F.sum(F.col("to") - F.col("from")).alias("taken"),
                                  F.array_sort(F.collect_list(F.struct("pass", "from", "to", "shard", F.col("place").alias("slot")))).alias("pieces")))
    return (rows.join(pieces, "row", "left").drop("source_no")
            .withColumns({"taken": F.coalesce("taken", F.lit(0)).cast("long"),
                          "pieces": F.coalesce("pieces", F.array().cast(pieces.schema["pieces"].dataType))}))


def _block_of(slot: pd.Series, blocks: pd.Series, seed: pd.Series) -> pd.Series:
    out = np.empty(len(slot), np.int64)
    keys = pd.DataFrame({"blocks": blocks, "seed": seed})
    for (n, own), at in keys.groupby(["blocks", "seed"]).indices.items():
        out[at] = permute(slot.to_numpy()[at], int(n), int(own))
    return pd.Series(out)


_TEXT_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``, ``source``) with each text cut to the words the mix takes.

    A document has a row for each pass that takes any of its words; a column
    ``n_chars`` follows the text.  Documents of which nothing is taken, such as
    those without words, are left out.
    """
    bound_batches(docs.sparkSession)
    docs, restored = shielded(docs, "text", "source", "n_chars")
    stored = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "to-mix")
    sized = staged(stored.select(F.col("_row").alias("row"), "source", word_count("text").alias("size")), "sizes")
    taken = mix(sized).where("taken > 0").select(
        F.col("row").alias("_row"), F.explode(F.array_distinct(F.transform("pieces", lambda p: p["pass"]))).alias("_pass"), "pieces")
    taken = taken.select("_row", F.filter("pieces", lambda p: p["pass"] == F.col("_pass")).alias("_pieces"))

    def cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, pieces, strict=True):
            words = [m.span() for m in _TEXT_WORD.finditer(text)]
            parts: list[list[int]] = []
            for piece in own:
                if parts and parts[-1][1] == piece["from"]:
                    parts[-1][1] = piece["to"]
                else:
                    parts.append([piece["from"], piece["to"]])
            out.append("\n".join(text[words[a][0]:words[b - 1][1]] for a, b in parts))
        return pd.Series(out)

    cut.__annotations__ = {"texts": pd.Series, "pieces": pd.Series, "return": pd.Series}
    mixed = stored.join(taken, "_row").withColumn("text", F.pandas_udf(cut, "string")("text", "_pieces"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(mixed)


def mixture_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Words of each document that the mix of all sources takes, and where in the mixed shards they go."""
    docs = lake_table(spark, lake_dir, "documents")
    # Ids may repeat or be missing.  Rows alike in id, source and size are numbered; which is which makes no difference.
    alike = docs.select("doc_id", "source", word_count("text").alias("size")).groupBy("doc_id", "source", "size").count()
    rows = alike.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
    sized = staged(rows.select(F.struct("doc_id", "source", "size", "copy").alias("row"), "source", "size"), "sizes")
    return mix(sized).select("row.doc_id", "size", "source_size", "target", "taken", "pieces")
