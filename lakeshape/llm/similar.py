"""Exact similarity join of texts on word shingles, by grouped prefixes.

Two sets that share at least ``percent`` of their union share a shingle among
the first few of each, under any one order of all shingles.  The order here puts
shingles first that no other text holds, then rarer before commoner ones, so
most texts have nothing in common with any other in their prefix and are done.

* Texts with equal sets are one node from the start.
* The place of a shingle in a set's order bounds what the set can share from
  there on, and so the size of a partner.  Nodes that share a prefix shingle but
  are too large for each other's bound are not brought together.
* The others meet in the group of the smallest node with that shingle; every pair
  that can link shares some group.
* A group looks for links that join what is still apart, not for all pairs.
  Large groups are cut into blocks that share some members; what remains apart
  from the group's main component then meets all members of about its size, one
  pair of blocks at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.perfect_hash import mix
from lakeshape.llm.shingles import shingle_hashes
from lakeshape.llm.staging import bound_batches, text_bytes
from lakeshape.operators.components import components
from lakeshape.session import lake_table, staged

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_SHINGLES = 2_000_000
SHARED_MEMBERS = 64
# Buckets of the count that tells very common shingles; its size is fixed, so it can be broadcast.
_BUCKETS = 1 << 18
_PARTS = 16


def _sets(batch: pd.DataFrame, size: int) -> list[np.ndarray]:
    return [np.unique(s) for s in shingle_hashes([bytes(t) for t in batch["text"]], size)]


def _node(shingles: np.ndarray) -> int:
    """One number for a set of shingles, whatever their order."""
    total = np.bitwise_xor(mix(shingles, 5).sum(dtype=np.uint64), mix(np.array([len(shingles)]), 6)[0])
    return int(total.view(np.int64))


def _prefix(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _prefix_of_smaller(n: int, percent: int) -> int:
    """How much of the smaller set of a pair holds a shingle of the larger one's prefix."""
    return n - -(-2 * percent * n // (100 + percent)) + 1


def common_buckets(docs: DataFrame, size: int) -> np.ndarray:
    """Which buckets of shingle hashes hold a very common shingle, counted over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros(_BUCKETS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            held = np.concatenate([np.zeros(0, np.uint64), *_sets(batch, size)])
            counts += np.bincount((held % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS)
        yield pd.DataFrame({"part": range(_PARTS), "texts": texts, "counts": [c.tobytes() for c in np.split(counts, _PARTS)]})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        texts: dict[int, int] = defaultdict(int)
        for batch in batches:
            for part, seen, counts in zip(batch["part"], batch["texts"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
                texts[part] += seen
        yield pd.DataFrame({"part": sums.keys(), "texts": [texts[p] for p in sums], "counts": [c.tobytes() for c in sums.values()]})

    schema = "part int, texts long, counts binary"
    rows = sorted(docs.mapInPandas(count, schema).repartition(_PARTS, "part").mapInPandas(total, schema).collect())
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]) if rows else np.zeros(_BUCKETS, np.int64)
    texts = rows[0].texts if rows else 0
    return counts > 2 * counts.mean() + texts / 4096 + 16


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text its node, set size, and the shingles that may be in its prefix.

    ``counted`` are the shingles whose frequency is looked up: a share of all,
    the same for every text, large enough to fill most prefixes.  ``others``
    fill up the prefixes of texts that have too few of those.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_buckets(docs, size))
    share = np.uint64(min(1.0, 1.3 * (1 - percent / 100) + 0.02) * 2**32)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in _sets(batch, size):
                rare = ~common.value[(shingles % np.uint64(_BUCKETS)).astype(np.int64)]
                picked = rare & ((mix(shingles, 8) >> np.uint64(32)) < share)
                missing = max(0, _prefix(len(shingles), percent) - int(picked.sum())) if len(shingles) else 0
                rest = np.concatenate((shingles[rare & ~picked], shingles[~rare]))[:missing]
                rows.append((_node(shingles), len(shingles), shingles[picked].view(np.int64), rest.view(np.int64)))
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | dict(
                zip(("node", "n_shingles", "counted", "others"), map(list, zip(*rows, strict=True)), strict=True)))

    return docs.mapInPandas(describe, "doc_id long, node long, n_shingles long, counted array<long>, others array<long>")


def _prefix_lists(texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n_shingles, reach) for the prefix shingles that other nodes may hold too.

    ``reach`` is the size of the largest set that can link with the node if this
    is the first shingle they share.
    """
    by_shingle = Window.partitionBy("shingle")
    # No counted shingle is very common, so no partition of the window is large.
    shared = (texts.select("node", F.explode("counted").alias("shingle"))
              .select("node", "shingle", F.count("*").over(by_shingle).alias("texts"),
                      F.min("node").over(by_shingle).alias("low"), F.max("node").over(by_shingle).alias("high"))
              .where("low < high").groupBy("node").agg(F.array_sort(F.collect_set(F.struct("texts", "shingle"))).alias("shared")))
    # Shingles of this node alone fill the prefix first.
    own = F.col("n_counted") - F.size("shared")
    room = (F.expr(f"n_shingles - ceil({percent} * n_shingles / 100) + 1") - own).cast("int")
    counted = (shared.join(nodes, "node").withColumn("room", room).where("room > 0")
               .select("node", "n_shingles", own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), F.col("room"))).alias("at", "s"))
               .select("s.shingle", "node", "n_shingles", (F.col("own") + F.col("at")).alias("place")))
    # Sets that link are close in size, so only neighbours by size matter.
    by_size = by_shingle.orderBy("n_shingles", "node")
    smaller, larger = F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    counted = (counted.withColumn("close", (100 * smaller >= percent * F.col("n_shingles"))
                                  | (100 * F.col("n_shingles") >= percent * larger)).where("close").drop("close"))
    others = (texts.select("node", "n_shingles", F.size("counted").alias("before"), F.posexplode("others").alias("at", "shingle"))
              .select("shingle", "node", "n_shingles", (F.col("before") + F.col("at")).alias("place")).distinct())
    reach = F.expr(f"(n_shingles - place) * {100 + percent} div {percent} - n_shingles")
    return counted.unionByName(others).select("shingle", "node", "n_shingles", reach.alias("reach"))


def _groups(lists: DataFrame) -> DataFrame:
    """(hub, node, reach): who meets because of a prefix shingle that leaves room for a partner."""
    hubs = lists.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("high"),
                                        F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")).where("hub < high")
    return (lists.join(hubs, "shingle").where("reach >= smallest AND n_shingles <= furthest")
            .groupBy("hub", "node").agg(F.max("reach").alias("reach")))


def _meetings(placed: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Visits by which all members apart from their group's main component meet every member they can link with.

    ``placed`` has (hub, node, doc_id, n_shingles, reach, root, main).  Sizes fall
    into bands so that links stay within neighbouring ones.  In each band a block
    of its members and a block of guests, those apart, make one place.
    """
    width = max(1.001 * math.log(100 / percent), 1e-6)
    hosts = placed.withColumn("band", F.floor(F.log("n_shingles") / width))
    guests = hosts.where("root <> main").withColumn("band", F.explode(F.array(*[F.col("band") + d for d in (-1, 0, 1)])))

    def summed(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("hub", "band").agg(
            F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias(f"{name}_blocks"),
            F.min("n_shingles").alias(f"{name}_smallest"), F.max("reach").alias(f"{name}_furthest"))

    bands = staged(summed(hosts, "host").join(summed(guests, "guest"), ["hub", "band"]), "bands")

    def visits(members: DataFrame, name: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(f"{name}_blocks")).cast("int")
        return (members.join(bands, ["hub", "band"])
                .where(f"reach >= {other}_smallest AND n_shingles <= {other}_furthest")
                .withColumns({name: mine, other: F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))})
                .select("hub", F.xxhash64("band", "host", "guest").alias("block"), "node", "root", "doc_id"))

    return visits(hosts, "host", "guest").unionByName(visits(guests, "guest", "host"))


def spanning_links(nodes: list[int], sets: list[np.ndarray], roots: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which pairs over the threshold connect; sets with one root count as joined."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = x = parent.get(parent[x], parent[x])
        return x

    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    index: dict[int, list[int]] = defaultdict(list)
    links = []
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        own, n, tried = sets[i], len(sets[i]), {i}
        first = np.argsort(counts[np.searchsorted(shingles, own)], kind="stable")[:_prefix(n, percent)]
        for shingle in own[first].tolist():
            for j in index[shingle]:
                if j in tried:
                    continue
                tried.add(j)
                other, a, b = sets[j], top(roots[i]), top(roots[j])
                if a == b or 100 * len(other) < percent * n:
                    continue
                at = np.searchsorted(own, other)
                both = int((own[np.minimum(at, n - 1)] == other).sum())
                if 100 * both >= percent * (n + len(other) - both):
                    parent[max(a, b)] = min(a, b)
                    links.append((nodes[i], nodes[j]))
        # Later sets are no smaller, so they meet this one within a shorter prefix.
        for shingle in own[first[:_prefix_of_smaller(n, percent)]].tolist():
            index[shingle].append(i)
    return links


def _link(docs: DataFrame, visits: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found where nodes meet; ``visits`` has (hub, block, node, root, doc_id)."""
    wanted = visits.groupBy("doc_id", "node").agg(F.collect_list(F.struct("hub", "block", "root")).alias("places"))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = _sets(batch, size)
            # Another text under the same id has another node.
            right = [_node(s) == node for s, node in zip(sets, batch["node"], strict=True)]
            yield pd.DataFrame({"node": batch["node"], "places": batch["places"], "shingles": [s.tobytes() for s in sets]})[right]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = None, {}
        for batch in batches:
            for hub, block, node, root, shingles in batch.itertuples(index=False):
                if (hub, block) != place:
                    yield from found(held)
                    place, held = (hub, block), {}
                held[node] = (np.frombuffer(shingles, np.uint64), root)
        yield from found(held)

    def found(held: dict) -> Iterator[pd.DataFrame]:
        if len(held) > 1:
            links = spanning_links(list(held), [s for s, _ in held.values()], [r for _, r in held.values()], percent)
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    sets = (docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id)).select("text", "node", "places")
            .mapInPandas(shingle, "node long, places array<struct<hub:long, block:long, root:long>>, shingles binary"))
    return (sets.select(F.explode("places").alias("p"), "node", "shingles")
            .select("p.hub", "p.block", "node", "p.root", "shingles")
            .repartition("hub", "block").sortWithinPartitions("hub", "block").mapInPandas(link, "a long, b long"))


def similar_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                  block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts link when they share at least ``percent`` percent of the union of
    their shingles; ``component_id`` is the smallest id that links reach, the
    own one included.  A text with fewer words than a shingle counts as one
    shingle; null, empty and wordless texts link with nothing.  Rows that share
    an id are judged by their own texts; rows without one never name a component.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = staged(_describe(docs, shingle_words, percent), "texts")
    worded = texts.where("n_shingles > 0")
    nodes = staged(worded.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                              F.first(F.size("counted")).alias("n_counted")), "nodes")
    lists = staged(_prefix_lists(worded, nodes, percent), "prefixes")
    groups = staged(_groups(lists).join(nodes, "node"), "groups")

    # Members fall into blocks of bounded size; some of a large group are in all of its blocks.
    sizes = groups.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"),
                                      F.ceil(F.count("*") / SHARED_MEMBERS).alias("step"),
                                      F.count("*").alias("members")).where("members > 1")
    members = groups.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("long"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).alias("block")
    shared = members.where("blocks > 1").where(F.pmod(F.xxhash64("node", F.lit(1)), F.col("step")) == 0).drop("block")
    visits = members.unionByName(shared.select("*", everywhere)).select("hub", "block", "node", F.col("node").alias("root"), "doc_id")
    links = staged(_link(docs, visits, shingle_words, percent), "links")
    roots = staged(components(links), "roots")

    if members.where("blocks > 1").limit(1).count():
        # Whoever is apart from the main component of a large group meets all of it that can link.
        placed = members.where("blocks > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        main = placed.groupBy("hub", "root").count().groupBy("hub").agg(F.max_by("root", "count").alias("main"))
        placed = staged(placed.join(main, "hub").select("hub", "node", "doc_id", "n_shingles", "reach", "root", "main"), "placed")
        visits = _meetings(placed, percent, block_shingles)
        links = links.unionByName(_link(docs, visits, shingle_words, percent))
        roots = staged(components(links), "roots")

    placed = texts.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(lake_table(spark, lake_dir, "documents"), shingle_words=3, percent=90)
