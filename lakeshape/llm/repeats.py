"""Removes every passage that occurs more than once, exactly, with suffix arrays.

Two equal stretches of ``LENGTH`` bytes hold the same short gram with the
smallest hash, so texts are cut into runs of neighbouring windows by that gram.
A run whose gram occurs nowhere else cannot repeat and is left alone.  The other
runs meet by gram, in shards; the suffix array of a shard, built by induced
sorting, and the common prefixes of neighbours in it tell which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.perfect_hash import mix
from lakeshape.llm.staging import bound_batches, text_bytes
from lakeshape.llm.suffixes import Prints, common_prefixes, suffix_array
from lakeshape.session import lake_table, staged

LENGTH = 200
SHARD_BYTES = 1_500_000
_RUN_WINDOWS = 512
_CHUNK_BYTES = 1 << 18


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text (gram hash, start, windows, times the gram occurs) of its runs of windows."""
    held: list[bytes] = []
    for at, text in enumerate(texts):
        held.append(text)
        if at + 1 == len(texts) or sum(map(len, held)) + len(texts[at + 1]) > _CHUNK_BYTES:
            yield from _runs_of_chunk(held, length)
            held = []


def _runs_of_chunk(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    gram = max(1, length // 3)
    width = length - gram + 1
    if len(data) < length:
        yield from ((np.zeros(0, np.int64),) * 4 for _ in texts)
        return
    grams = mix(Prints(data).of(np.arange(len(data) - gram + 1), gram), 2)
    least = _sliding(grams, width, np.minimum)
    valid = np.zeros(len(least) + 1, np.int64)
    sizes = np.diff(ends, prepend=0)
    whole = sizes >= length
    np.add.at(valid, (ends - sizes)[whole], 1)
    np.add.at(valid, (ends - length + 1)[whole], -1)
    places = np.flatnonzero(np.cumsum(valid[:-1]))
    keys = least[places]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (np.diff(places) != 1)))[:len(places)]
    # Texts follow each other without a gap where the next one is long enough.
    new |= np.isin(places, ends - sizes)
    begun = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
    new |= (np.arange(len(places)) - begun) % _RUN_WINDOWS == 0
    first = np.flatnonzero(new)
    starts, keys = places[first], keys[first]
    windows = np.diff(np.append(first, len(places)))

    # How often a run's own gram occurs in it: more than once where the run may repeat itself.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    chosen = np.flatnonzero(grams == _sliding(padded, width, np.maximum)[:len(grams)])
    numbers = np.unique(np.concatenate((keys, grams[chosen])), return_inverse=True)[1] * len(data)
    spots = np.sort(numbers[len(keys):] + chosen)
    times = (np.searchsorted(spots, numbers[:len(keys)] + starts + windows + width - 1)
             - np.searchsorted(spots, numbers[:len(keys)] + starts))
    owner = np.searchsorted(ends, starts, side="right")
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    yield from zip(*(np.split(x, cuts) for x in (keys.view(np.int64), starts - (ends - sizes)[owner], windows, times)), strict=True)


def repeated_windows(slices: list[bytes], length: int) -> list[np.ndarray]:
    """Which windows of each slice also start elsewhere in the slices."""
    text = np.frombuffer(b"".join(s + b"\0" for s in slices), np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum([len(s) + 1 for s in slices]) - 1
    text[ends] = 0
    place = np.arange(len(text))
    whole = place + length <= ends[np.searchsorted(ends, place)]
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length, whole) >= length
    twin = order[:-1][shared[order[1:]]]
    shared[twin] = True
    return [part[:max(0, len(s) - length + 1)] for part, s in zip(np.split(shared, ends[:-1] + 1), slices, strict=True)]


def _covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges that windows at ``starts`` (ascending) cover."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(run[0]), int(run[-1]) + length) for run in np.split(starts, cuts)]


def repeated_ranges(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Distinct texts that hold repeats: ``text_key``, ``text`` and the ``ranges`` that repeats cover."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(window_runs([bytes(t) for t in batch["text"]], length))
            gram, start, windows, times = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"gram": gram, "text_key": np.repeat(batch["text_key"], [len(f[0]) for f in found]),
                                "place": start * 1024 + windows, "times": times})

    found = docs.where(F.length("text") >= length).select("text_key", "text").mapInPandas(
        runs, "gram long, text_key long, place long, times long")
    again = found.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1").select("gram")
    marked = (found.select("gram", "text_key", "place").join(again, "gram")
              .groupBy("text_key").agg(F.collect_set(F.struct("place", "gram")).alias("runs")))
    one_each = docs.groupBy("text_key").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    held = staged(docs.join(one_each.join(marked, "text_key"), ["text_key", "row"])
                  .dropDuplicates(["text_key"]).drop("row"), "repeats")

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A copied text repeats everywhere; its passages still count for others.
            rows = [(run["gram"], key, run["place"] >> 10, _cut(text, run["place"], length), copies > 1)
                    for key, text, copies, own in zip(batch["text_key"], batch["text"], batch["copies"], batch["runs"], strict=True)
                    for run in own]
            yield pd.DataFrame(rows, columns=["gram", "text_key", "start", "slice", "copied"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = _Shard(length, shard_bytes)
        for batch in batches:
            for row in batch.itertuples(index=False):
                shard.add(*row)
            yield shard.found()
        shard.close()
        yield shard.found()

    ranges = staged(held.select("text_key", "text", "copies", "runs")
                    .mapInPandas(slices, "gram long, text_key long, start long, slice binary, copied boolean")
                    .repartition("gram").sortWithinPartitions("gram", "slice")
                    .mapInPandas(search, "text_key long, low long, high long, print long"), "ranges")
    # Windows of grams that too many different passages share are told apart by their fingerprint.
    prints = ranges.where("print IS NOT NULL")
    twice = prints.groupBy("print").count().where("count > 1")
    covered = (ranges.where("print IS NULL").select("text_key", "low", "high")
               .unionByName(prints.join(twice, "print").select("text_key", "low", "high"))
               .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges")))
    return held.select("text_key", "text").join(covered, "text_key")


def _cut(text: bytes, place: int, length: int) -> bytes:
    """The bytes that a run of windows covers; ``place`` packs its start and number of windows."""
    start, windows = place >> 10, place & 1023
    return text[start:start + windows + length - 1]


class _Shard:
    """Takes slices in order of gram and content, and searches them when enough are held.

    A gram with more different slices than a shard can hold is crowded: its
    windows are left to a count by fingerprint, so no task holds more than a shard.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.gram, self.crowded, self.size = None, False, 0
        self.done: list[tuple] = []  # slices of finished grams
        self.rows: list[tuple] = []  # slices of the current gram
        self.out: list[tuple] = []

    def found(self) -> pd.DataFrame:
        """The ranges found since the last call; those with a print still need its count."""
        rows, self.out = self.out, []
        return pd.DataFrame(rows, columns=["text_key", "low", "high", "print"]).astype({"print": "Int64"})

    def add(self, gram: int, text_key: int, start: int, piece: bytes, copied: bool) -> None:
        if gram != self.gram:
            self._finish()
            self.gram = gram
            if self.size > self.most:
                self._search()
        elif self.rows and self.rows[-1][2] == piece:
            # Equal slices repeat as a whole; one stays to be compared with others.
            self.rows[-1][3][0] = True
            self.out.append((text_key, start, start + len(piece), None))
            return
        self.rows.append((text_key, start, piece, [copied]))
        self.size += len(piece)
        if self.crowded or len(self.rows) * self.length > self.most:
            self.crowded = True
            self._print(self.rows[:-1])
            self.rows = self.rows[-1:]

    def close(self) -> None:
        self._finish()
        self._search()

    def _finish(self) -> None:
        if self.crowded:
            self._print(self.rows)
        else:
            self.done += self.rows
        self.rows, self.crowded = [], False

    def _print(self, rows: list[tuple]) -> None:
        for text_key, start, piece, copied in rows:
            self.size -= len(piece)
            marks = Prints(np.frombuffer(piece, np.uint8)).of(np.arange(len(piece) - self.length + 1), self.length)
            found = [(text_key, start + i, start + i + self.length, mark)
                     for i, mark in enumerate(mix(marks, 4).view(np.int64).tolist())]
            self.out += found * (2 if copied[0] else 1)

    def _search(self) -> None:
        if self.done:
            repeated = repeated_windows([piece for _, _, piece, _ in self.done], self.length)
            for (text_key, start, piece, copied), hits in zip(self.done, repeated, strict=True):
                ranges = [(0, len(piece))] if copied[0] else _covered(np.flatnonzero(hits), self.length)
                self.out += [(text_key, start + a, start + b, None) for a, b in ranges]
        self.done, self.size = [], 0


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of every text once all its repeated passages are gone.

    A byte goes when a stretch of ``length`` bytes over it also starts anywhere
    else, in the same text or another; stretches are judged on the input and do
    not cross texts.  Returns per row of ``docs`` (``doc_id``, ``text``):
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256``.  Null and empty texts keep their nothing; repeated rows are
    copies of each other.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", text_bytes().alias("text")).withColumn("text_key", F.xxhash64("text"))
    marked = repeated_ranges(docs.withColumn("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))), length, shard_bytes)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, ranges in zip(batch["text_key"], batch["text"], batch["ranges"], strict=True):
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, [r["low"] for r in ranges], 1)
                np.add.at(edges, [r["high"] for r in ranges], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((key, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["text_key", "n_removed", "n_spans", "kept"])

    changed = marked.mapInPandas(cut, "text_key long, n_removed long, n_spans long, kept string")
    return (docs.select("doc_id", "text_key", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("own"))
            .join(changed, "text_key", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "own").alias("kept_sha256")))


def repeats_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere and the digest of the rest."""
    return without_repeats(lake_table(spark, lake_dir, "documents"))
