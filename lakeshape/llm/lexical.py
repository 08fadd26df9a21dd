"""Ranked search by shared terms over a K2-treap of each range of documents.

Terms are the rows and documents the columns of a grid that holds what a term
adds to a document's score.  Quartering the grid again and again gives a tree
whose cells keep the largest value inside; empty quarters are not stored.  An item
goes down the paths of all its terms at once, halving a range of documents at each
step.  The weighted maxima of the cells it stands on bound the score of every
document in the range, so ranges are opened best first, and those that cannot
reach the results found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.shingles import LETTER_WORDS, word_hashes
from lakeshape.llm.staging import bound_batches, text_bytes
from lakeshape.session import lake_table, staged

RESULTS = 20
# Terms of the items that are searched in one pass; bounds what is broadcast.
TERMS_PER_PASS = 1 << 20
RANGE_DOCS = 8192
RANGE_POSTINGS = 1 << 21
_OPENED_AT_ONCE = 256
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "item int, doc_id long, score long"


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Each of the low 32 bits moved to twice its place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """The largest value of every non-empty quarter of a sparse grid, of its quarters, and so on.

    Cells of all levels lie in one row, the root at 1; cell 0 is empty.  ``quarters`` has
    a bit for each child that exists, and ``first`` the place of the first of them.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        row_bits, column_bits = max(n_rows - 1, 1).bit_length(), max(n_columns - 1, 1).bit_length()
        self.depth = max(row_bits, column_bits)
        # Few rows are spread over the whole side, so that quarters tell them apart early.
        self.row_shift, self.column_shift = self.depth - row_bits, self.depth - column_bits
        codes = (_spread_bits(rows << self.row_shift) << np.uint64(1)) | _spread_bits(columns << self.column_shift)
        order = np.argsort(codes)
        codes, best = codes[order], values[order]
        levels = [(best, np.zeros(len(best), np.uint8), np.zeros(len(best), np.int64))]
        for _ in range(self.depth):
            above = codes >> np.uint64(2)
            first = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1])))
            quarter = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
            best = np.maximum.reduceat(best, first)
            levels.append((best, np.bitwise_or.reduceat(quarter, first), first))
            codes = above[first]
        levels.reverse()
        ends = np.cumsum([1, *(len(level[0]) for level in levels)])
        self.best = np.concatenate([[0], *(level[0] for level in levels)]).astype(np.int64)
        self.quarters = np.concatenate([[0], *(level[1] for level in levels)]).astype(np.uint8)
        self.first = np.concatenate([[0], *(level[2] + end for level, end in zip(levels, ends[1:], strict=True))])

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weighted sums of at least the ``k`` best ones that reach ``least``, those equal to the last included."""
        rows = rows << self.row_shift
        bounds = np.array([self.best[1] * weights.sum()])
        level, column, cells = np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, len(rows)), np.int64)
        found, sums = [], np.zeros(0, np.int64)
        while len(bounds):
            pick = np.zeros(len(bounds), bool)
            pick[np.argpartition(-bounds, min(_OPENED_AT_ONCE, len(bounds)) - 1)[:_OPENED_AT_ONCE]] = True
            depth, at, own = level[pick], column[pick], cells[pick]
            halves = []
            row_half = (rows[None, :] >> (self.depth - 1 - depth)[:, None]) & 1
            held, first = self.quarters[own], self.first[own]
            for half in (0, 1):
                quarter = (row_half * 2 + half).astype(np.uint8)
                there = (held >> quarter) & 1
                before = np.bitwise_count(held & ((np.uint8(1) << quarter) - np.uint8(1)).astype(np.uint8))
                child = np.where(there, first + before, 0)
                halves.append((self.best[child] @ weights, depth + 1, at * 2 + half, child))
            new = [np.concatenate(x) for x in zip(*halves, strict=True)]
            single = (new[1] == self.depth) & (new[0] >= least)
            if single.any():
                found.append((new[2][single], new[0][single]))
                sums = np.concatenate((sums, new[0][single]))
                if len(sums) >= k:
                    sums = -np.partition(-sums, k - 1)[:k]
                    least = max(least, int(sums.min()))
            bounds, level, column, cells = (np.concatenate((old[~pick], x[new[1] < self.depth]))
                                            for old, x in zip((bounds, level, column, cells), new, strict=True))
            reach = bounds >= least
            bounds, level, column, cells = bounds[reach], level[reach], column[reach], cells[reach]
        if not found:
            return np.zeros(0, np.int64), sums
        columns, sums = (np.concatenate(x) for x in zip(*found, strict=True))
        return columns[sums >= least] >> self.column_shift, sums[sums >= least]


def term_weight(documents: int, holding: int) -> int:
    """How much a term held by ``holding`` of so many documents counts."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the sorted ``vocabulary`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = known.value
        for batch in batches:
            sizes, held, counts = [], [], []
            for hashes in word_hashes([bytes(t) for t in batch["text"]], LETTER_WORDS):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                own, n = np.unique(at[terms[at] == hashes], return_counts=True)
                sizes.append(len(hashes))
                held.append(own)
                counts.append(n)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "terms": held, "counts": counts})

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInPandas(count, _POSTINGS)


def _item_terms(items: DataFrame) -> DataFrame:
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([h.view(np.int64) for h in word_hashes([bytes(t) for t in texts], LETTER_WORDS)])

    terms.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return items.where("item_id IS NOT NULL").select("item_id", F.pandas_udf(terms, "array<long>")(text_bytes()).alias("terms")).where(
        F.size("terms") > 0)


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, terms_per_pass: int = TERMS_PER_PASS,
           range_docs: int = RANGE_DOCS) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, above 0; equal scores go by
    ascending ``doc_id``.  Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased, told apart by 64-bit hashes.  A term counts more the fewer documents
    hold it and, with falling gain, the more often a document repeats it; long documents count
    less.  Null and empty texts hold no term; items without an id or a term get no result.
    Documents without an id enter the statistics only.  Rows that share an id are documents,
    or items, of their own.

    Items are searched in passes of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    asked = staged(_item_terms(items), "item-terms")
    passes = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_per_pass))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    results = [_search_pass(docs, asked.where(turn == no), k, range_docs) for no in range(passes)]
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found


def _search_pass(docs: DataFrame, asked: DataFrame, k: int, range_docs: int) -> DataFrame:
    spark = docs.sparkSession
    items = asked.collect()  # bounded by the terms of a pass
    kind = asked.schema["item_id"].dataType.simpleString()
    if not items:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    vocabulary = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in items]).view(np.uint64))
    postings = staged(_postings(docs, vocabulary), "postings")
    whole = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    # Rows of the grid go by frequency: rare terms share cells that are mostly empty.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    wanted = []
    for item in items:
        own, times = np.unique(np.searchsorted(vocabulary, np.array(item.terms, np.int64).view(np.uint64)), return_counts=True)
        weights = times * np.array([term_weight(whole.docs, int(n)) for n in holding[own]], np.int64)
        wanted.append((row_of[own], weights))
    plan = spark.sparkContext.broadcast((row_of, wanted, [r.item_id for r in items]))
    n_docs, n_terms = whole.docs, whole.terms or 1

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row_of, wanted, _ = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for ids, sizes, terms, counts, columns in _ranges(batches, range_docs):
            length = 75 + 25 * sizes * n_docs // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 12 * length[columns])
            grid = K2Treap(row_of[terms], columns, values, len(row_of), len(ids))
            for no, (rows, weights) in enumerate(wanted):
                scores, docs_found = best[no]
                at, sums = grid.search(rows, weights, k, int(scores[-1]) if len(scores) == k else 1)
                scores, docs_found = np.concatenate((scores, sums)), np.concatenate((docs_found, ids[at]))
                top = np.lexsort((docs_found, -scores))[:k]
                best[no] = scores[top], docs_found[top]
        for no, (scores, docs_found) in enumerate(best):
            if len(scores):
                yield pd.DataFrame({"item": no, "doc_id": docs_found, "score": scores})

    found = postings.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInPandas(rank, _FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def name(numbers: pd.Series) -> pd.Series:
        return pd.Series([plan.value[2][no] for no in numbers])

    name.__annotations__ = {"numbers": pd.Series, "return": pd.Series}
    return ranked.select(F.pandas_udf(name, kind)("item").alias("item_id"), "rank", "doc_id", "score")


def _ranges(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple]:
    """Ids and sizes of a bounded number of documents, shortest first, and their postings: terms, counts and columns."""
    held, postings = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            held.append(row)
            postings += len(row.terms)
            if len(held) == most or postings >= RANGE_POSTINGS:
                yield _range(held)
                held, postings = [], 0
    if held:
        yield _range(held)


def _range(held: list) -> tuple:
    held.sort(key=lambda row: row.n)
    return (np.array([row.doc_id for row in held], np.int64), np.array([row.n for row in held], np.int64),
            np.concatenate([row.terms for row in held]).astype(np.int64), np.concatenate([row.counts for row in held]).astype(np.int64),
            np.repeat(np.arange(len(held)), [len(row.terms) for row in held]))


def search_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by shared terms."""
    return search(lake_table(spark, lake_dir, "documents"), lake_table(spark, lake_dir, "benchmark"))
