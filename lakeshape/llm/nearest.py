"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

A vector is kept as the signs of its randomly rotated, normalized form (one bit
a dimension) and two scalars.  The inner product with a query is estimated from
the packed bits alone, with a bound on the error that holds with high
probability; only vectors whose bound reaches the best found are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.session import lake_table, staged

NEIGHBOURS = 20
VECTORS_PER_SHARD = 8192
# Standard deviations of the estimate within which a vector is still compared exactly.
ERROR_WIDTH = 3.0
# Vectors compared exactly for each neighbour wanted, to learn what the others have to reach.
_TRIED_PER_NEIGHBOUR = 8
# Relative error of an inner product in double precision, with room to spare.
_ROUNDING = 1e-11
# Queries whose estimates are held at once.
_QUERIES_AT_ONCE = 128
_FOUND = "query_id long, vec_id long, score double"


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class BitIndex:
    """One-bit codes of a shard of vectors, with their original values for reranking."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        dim = vectors.shape[1]
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.centre = self.vectors.mean(axis=0)
        rest = self.vectors - self.centre
        norms = np.linalg.norm(rest, axis=1)
        turned = (rest / np.maximum(norms, 1e-300)[:, None]) @ turn.T
        self.codes = np.packbits(turned > 0, axis=1)
        # Inner product of each unit vector with its own code: the correction of the estimate.
        fit = np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(dim), 1e-9)
        self.scale = norms / fit / np.sqrt(dim)
        self.spread = norms * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(dim - 1, 1))

    def _signs(self) -> np.ndarray:
        """The signs that the packed bits stand for, one row a dimension."""
        return np.unpackbits(self.codes, axis=1, count=self.vectors.shape[1]).T * 2.0 - 1.0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, turned: np.ndarray, k: int,
               width: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and exact scores of the ``k`` nearest of each query, by score and then id."""
        signs, found = self._signs(), []
        for at in range(0, len(queries), _QUERIES_AT_ONCE):
            part = slice(at, at + _QUERIES_AT_ONCE)
            estimates = (turned[part] @ signs) * self.scale + (queries[part] @ self.centre)[:, None]
            found += [self._rerank(*one, k, width) for one in zip(query_ids[part], queries[part], estimates, strict=True)]
        return found

    def _rerank(self, query_id: int, query: np.ndarray, estimate: np.ndarray, k: int, width: float):
        own = slice(np.searchsorted(self.ids, query_id), np.searchsorted(self.ids, query_id, "right"))
        reach = estimate + self.spread * (width * np.linalg.norm(query))
        estimate[own] = reach[own] = -np.inf
        near = np.delete(np.arange(len(estimate)), own)
        tried = k * _TRIED_PER_NEIGHBOUR
        if len(near) > tried:
            # The k-th best of the most promising vectors is what others have to reach.
            near = np.argpartition(estimate, -tried)[-tried:]
            near = np.flatnonzero(reach >= self._kth_best(self.vectors[near] @ query, query, k))
        if len(near) > k:
            rough = self.vectors[near] @ query
            near = near[rough >= self._kth_best(rough, query, k)]
        # Summed row by row, so equal vectors get equal scores.
        scores = (self.vectors[near] * query).sum(axis=1)
        top = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near[top]], scores[top]

    def _kth_best(self, products: np.ndarray, query: np.ndarray, k: int) -> float:
        """The k-th largest inner product, less what rounding may add to it."""
        return np.partition(products, -k)[-k] - _ROUNDING * self.longest * np.linalg.norm(query)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
            vectors_per_shard: int = VECTORS_PER_SHARD, error_width: float = ERROR_WIDTH) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner
    product in double precision); ties go to the smaller id, and a query's own
    id is no candidate.  Vectors that are null, zero, of another length than
    most, or hold null or non-finite components take no part, nor do rows
    without an id.  Of queries that share an id the smallest vector counts.

    Vectors are indexed in shards of bounded size; every query visits each
    shard, streamed, and leaves ``k`` rows there.
    """
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = staged(vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>")), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.mode(F.size("embedding"), deterministic=True).alias("dim")).first()
    dim, shards = size.dim or 0, max(1, -(-size.n // vectors_per_shard))
    rows = rows.where(F.size("embedding") == dim)
    asked = (queries.where(usable & (F.size("embedding") == dim))
             .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))
    visits = (rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "*")
              .unionByName(asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                        F.lit(1).alias("asks"), "*")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, shard, held, index = rotation(dim), None, [], None
        for batch in batches:
            for number, part in batch.groupby("shard"):
                if number != shard:
                    shard, held, index = number, [], None
                stored = part[part["asks"] == 0]
                if len(stored):
                    held.append((stored["vec_id"].to_numpy(), np.stack(stored["embedding"].to_numpy())))
                asks = part[part["asks"] == 1]
                if len(asks) and held:
                    index = index or BitIndex(*(np.concatenate(x) for x in zip(*held, strict=True)), turn)
                    points = np.stack(asks["embedding"].to_numpy())
                    found = index.search(asks["vec_id"].to_numpy(), points, points @ turn.T, k, error_width)
                    yield pd.DataFrame({"query_id": np.repeat(asks["vec_id"], [len(ids) for ids, _ in found]),
                                        "vec_id": np.concatenate([ids for ids, _ in found]),
                                        "score": np.concatenate([scores for _, scores in found])})

    found = (visits.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInPandas(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = lake_table(spark, lake_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
