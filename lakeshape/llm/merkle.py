"""A Merkle manifest of a table: one root, and a proof for every row.

Rows of a group are leaves in key order; every ``fanout`` consecutive nodes have
one parent until a single node, the group's root, remains; the groups' roots, in
group order, have a tree of their own.  Leaves are cut into aligned blocks that a
task hashes alone.  The blocks' roots then meet in a butterfly exchange: in each
round, blocks of neighbouring subtrees swap the roots they have reached, and each
hashes the common parent for itself.  A block thus learns the siblings above it
on the way up, and no pass leads back down.

Digests are the lower-case hex SHA-256 of their inputs' texts joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.staging import bound_batches
from lakeshape.session import lake_table, staged

FANOUT = 2
BLOCK_LEAVES = 4096
_PROOFS = "root string, proof_sha256 string, folded_root string"


def row_digest(*fields: Column) -> Column:
    """The digest of a row: of each field ``-`` if null, else its byte count, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def numbered(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the row's number in its group from 0 by ``order``, and ``places``, the group's size.

    Rows are sorted across tasks; each then adds the count of its group's rows in
    earlier ones, so no task holds a large group.
    """
    # The partition count is stated, so that adaptive execution leaves the numbers of partitions alone.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    stored = staged(ranged.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ordered")
    held = stored.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    by_group = Window.partitionBy(*groups)
    held = held.withColumns({
        "_before": F.sum("_n").over(by_group.orderBy("_part")) - F.col("_n"), "places": F.sum("_n").over(by_group)})
    held = held.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_part").alias("_of"), "_first", "_before", "places")
    same = F.col("_part") == F.col("_of")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_of_{group}"))
    return stored.join(held, same).withColumn("place", F.col("_before") + F.col("_at") - F.col("_first")).select(
        *rows.columns, "place", "places")


def _digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def subtree(leaves: list[str], fanout: int, most: int) -> list[list[str]]:
    """The levels above consecutive leaves, leaves first: ``most`` of them, or until one node remains."""
    levels = [leaves]
    for _ in range(most):
        below = levels[-1]
        levels.append([_digest(below[at:at + fanout]) for at in range(0, len(below), fanout)])
    return levels


def _height(places: int, fanout: int) -> int:
    height, reach = 0, 1
    while reach < places:
        height, reach = height + 1, reach * fanout
    return height


def exchange(nodes: DataFrame, groups: list[str], fanout: int = FANOUT) -> DataFrame:
    """Root and upper siblings of every node, by a butterfly exchange.

    ``nodes`` has the ``groups``, ``place`` (from 0 in its group), ``places`` and
    ``digest``.  Returns it with ``digest`` now the group's root, and ``path``, array
    of (at, others): the node's place in each run on the way up and the digests
    of the run's other nodes.

    In round r a node stands for the subtree of ``fanout ** r`` nodes that it lies in,
    and meets one node of each neighbouring subtree.  The last subtree may have
    fewer nodes; each then meets several, so every node hears of all neighbours.
    """
    out = nodes.withColumn("path", F.array().cast("array<struct<at:int, others:array<string>>>"))
    reach, most = 1, nodes.agg(F.max("places")).first()[0] or 0
    while reach < most:
        tree = F.floor(F.col("place") / reach)
        own = F.pmod("place", F.lit(reach))
        present = F.least(F.lit(reach), F.col("places") - tree * reach)
        sent = out.withColumns({"_own": own, "_tree": tree, "_seat": F.explode(F.sequence(own, F.lit(reach - 1), present))})
        meeting = Window.partitionBy(*groups, F.floor(F.col("_tree") / fanout), "_seat")
        run = F.array_sort(F.collect_list(F.struct("_tree", "digest")).over(meeting))
        met = sent.withColumn("_run", run).where("_seat = _own")
        others = F.transform(F.filter("_run", lambda x: x._tree != F.col("_tree")), lambda x: x.digest)
        step = F.struct(F.pmod("_tree", F.lit(fanout)).cast("int").alias("at"), others.alias("others"))
        above = F.sha2(F.concat_ws("", F.transform("_run", lambda x: x.digest)), 256)
        going = F.col("places") > reach  # else the root is reached
        out = met.select(*groups, "place", "places", *[c for c in nodes.columns if c not in (*groups, "place", "places", "digest")],
                         F.when(going, above).otherwise(F.col("digest")).alias("digest"),
                         F.when(going, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"))
        reach *= fanout
    return out


def prove(rows: DataFrame, group: str, key: str, fanout: int = FANOUT, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """The manifest's root and a checked proof for every row.

    ``rows`` has the columns ``group``, ``key``, ``leaf`` (the digest recorded for the row) and
    ``presented`` (the digest of the row as it is now); others are left out.  Groups and keys are
    ordered with nulls first, texts by bytes, rows with equal keys by leaf.  Returns ``key``,
    ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (digest of all siblings from
    leaf to root) and ``folded_root`` (what the presented digest and the siblings give: the root
    if nothing changed).  An empty table has no rows and no root.
    """
    local = 0
    while fanout ** (local + 1) <= block_leaves:
        local += 1
    size = fanout**local
    leaves = numbered(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", "presented"), ["group"], ["key", "leaf"])
    gathered = leaves.groupBy("group", "places", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "presented"))).alias("rows"))
    gathered = gathered.select("group", "places", "block", *[F.col(f"rows.{c}").alias(f"{c}s") for c in ("key", "leaf", "presented")])

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["digest"] = [subtree(list(own), fanout, min(local, _height(n, fanout)))[-1][0]
                               for own, n in zip(batch["leafs"], batch["places"], strict=True)]
            yield batch

    bound_batches(rows.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gathered.schema)
    blocks = staged(gathered.mapInPandas(top, f"{schema}, digest string"), "blocks")
    nodes = blocks.select("group", F.col("block").alias("place"), F.ceil(F.col("places") / size).alias("places"), "digest")
    met = staged(exchange(nodes, ["group"], fanout), "block-paths")
    roots = numbered(met.where("place = 0").select("group", "digest"), [], ["group"])
    roots = exchange(roots.withColumn("subroot", F.col("digest")), [], fanout)

    found = met.alias("m").join(roots.alias("r"), F.col("m.group").eqNullSafe(F.col("r.group"))).select(
        F.col("m.group").alias("_group"), F.col("m.place").alias("_block"), "subroot", F.col("r.digest").alias("root"),
        F.concat("m.path", "r.path").alias("path"))
    whole = blocks.join(found, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))).select(
        "places", "keys", "leafs", "presenteds", "subroot", "root", "path")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                levels = subtree(list(block.leafs), fanout, min(local, _height(block.places, fanout)))
                upper = [(step["at"], list(step["others"])) for step in block.path]
                above = "".join(digest for _, others in upper for digest in others)
                proofs, folded = [], []
                for no, presented in enumerate(block.presenteds):
                    siblings, digest, at = [], presented, no
                    for level in levels[:-1]:
                        run = at - at % fanout
                        left, right = level[run:at], level[at + 1:run + fanout]
                        siblings += left + right
                        digest, at = _digest([*left, digest, *right]), at // fanout
                    for place, others in upper:
                        digest = _digest([*others[:place], digest, *others[place:]])
                    proofs.append(_digest([*siblings, above]))
                    folded.append(digest)
                yield pd.DataFrame({"key": block.keys, "leaf": block.leafs, "subroot": block.subroot, "root": block.root,
                                    "proof_sha256": proofs, "folded_root": folded})

    kind = rows.schema[key].dataType.simpleString()
    return whole.mapInPandas(fold, f"key {kind}, leaf string, subroot string, {_PROOFS}").withColumnRenamed("key", key)


def manifest_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked against copies of which a seventh has a changed length field.

    The changes are made up, to show that a proof fails for a changed row and for no other.
    """
    docs = lake_table(spark, lake_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    recorded = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                           F.when(changed, leaf(F.col("n_chars") + 1)).alias("presented"))
    proofs = prove(recorded.withColumn("presented", F.coalesce("presented", "leaf")), "lang", "doc_id")
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
