"""Finds passages of benchmark items inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.shingles import LETTER_WORDS
from lakeshape.llm.staging import bound_batches, text_bytes
from lakeshape.session import lake_table

WINDOW_WORDS = 10
# Items whose windows share one automaton; bounds each broadcast and each task's automaton.
ITEMS_PER_AUTOMATON = 20_000

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start:int, end:int>>"


def _line(words: list[bytes]) -> str:
    """Words between single spaces; one character per byte, so any byte is safe."""
    return f" {b' '.join(words).decode('latin-1')} "


def _windows(items: list[tuple[str, bytes]], size: int) -> dict[str, list[str]]:
    """Every window of consecutive item words, with the items that hold it."""
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = text.translate(LETTER_WORDS).split()
        for at in range(max(1, len(words) - size + 1) if words else 0):
            found[_line(words[at:at + size])].add(item)
    return {window: sorted(held) for window, held in found.items()}


class PassageScanner:
    """Scans normalized texts for windows, and maps hits back to the original text."""

    def __init__(self, windows: dict[str, list[str]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            self.automaton.add_word(window, (len(window), window.count(" ") - 1, items))
        self.automaton.make_automaton()

    def scan(self, line: str, hit: np.ndarray, items: set[str]) -> None:
        """Mark the hit words of one normalized line in ``hit`` and add the items found."""
        if not len(self.automaton) or not len(hit):
            return
        found = [(end + 1 - size, n, held) for end, (size, n, held) in self.automaton.iter(line)]
        if found:
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
            first = np.searchsorted(spaces, [start for start, _, _ in found])
            edges = np.zeros(len(hit) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + [n for _, n, _ in found], -1)
            hit |= np.cumsum(edges[:-1]) > 0
            for held in {id(held): held for _, _, held in found}.values():
                items.update(held)


def _spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as character offsets of the original text."""
    words = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [(words[a][0], words[b - 1][1]) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  items_per_automaton: int = ITEMS_PER_AUTOMATON) -> DataFrame:
    """``docs`` with the benchmark passages each text holds; one scan, no shuffle.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window of
    ``window_words`` consecutive item words; a shorter item is one window),
    ``items`` (ids of the items found, as sorted strings) and ``spans`` (the hit
    runs as character offsets).  Columns of those names are replaced.  Null and
    empty texts have no words; items without words or without an id are never
    found; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string"), text_bytes()).toLocalIterator()
    blocks = []
    while block := [(item, bytes(text)) for item, text in islice(rows, items_per_automaton)]:
        blocks.append(spark.sparkContext.broadcast(_windows(block, window_words)))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = PassageScanner(blocks[0].value) if len(blocks) == 1 else None
        for batch in batches:
            texts = [bytes(t) if t is not None else b"" for t in batch.pop("_bytes")]
            lines = [_line(text.translate(LETTER_WORDS).split()) for text in texts]
            # Every word has a space after it, and the first one has one before it.
            hits = [np.zeros(line.count(" ") - 1 if len(line) > 2 else 0, bool) for line in lines]
            items: list[set[str]] = [set() for _ in texts]
            for block in blocks:
                current = scanner or PassageScanner(block.value)
                for line, hit, found in zip(lines, hits, items, strict=True):
                    current.scan(line, hit, found)
            batch["n_words"] = [len(hit) for hit in hits]
            batch["n_hit"] = [int(hit.sum()) for hit in hits]
            batch["items"] = [sorted(found) for found in items]
            batch["spans"] = [_spans(text, hit) if hit.any() else [] for text, hit in zip(texts, hits, strict=True)]
            yield batch

    kept = docs.drop("n_words", "n_hit", "items", "spans", "_bytes")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [_HITS])
    return kept.withColumn("_bytes", text_bytes()).mapInPandas(scan, schema)


def passages_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and which items it holds."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    hits = find_passages(docs, lake_table(spark, lake_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
