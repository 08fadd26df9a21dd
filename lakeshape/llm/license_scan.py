"""Finds license notices in texts: MinHash retrieves templates, exact containment verifies them.

Windows of one, two, four ... shingles slide over the text.  A window and a
template of its length class collide where one of ``BANDS`` hash functions has
the same smallest shingle in both.  A window that holds four fifths of a
template's shingles shares at least a third of the union of both, so with 24
bands of one row it collides with probability above 0.9999.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.license_templates import TEMPLATES
from lakeshape.llm.perfect_hash import mix
from lakeshape.llm.shingles import LETTER_WORDS, shingle_hashes
from lakeshape.llm.staging import bound_batches, text_bytes
from lakeshape.session import lake_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# A notice may be this much longer than its template, by names, dates and other words put in.
STRETCH = 1.25
BANDS = 24
_FACTORS = mix(np.arange(BANDS, dtype=np.uint64), 41) | np.uint64(1)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_HITS = "array<struct<license:string, start:int, end:int, containment:double>>"


class TemplateIndex:
    """Smallest shingles of every template under each hash function, by length class."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(s) for s in shingle_hashes([t.encode() for _, t in templates], SHINGLE_WORDS, LETTER_WORDS)]
        self.levels = 1 + max((len(s) - 1).bit_length() for s in self.sets)
        self.minima: list[list[dict[int, list[int]]]] = [[{} for _ in range(BANDS)] for _ in range(self.levels)]
        # The shingles that are some template's smallest under some hash function.
        self.anchors: set[int] = set()
        for no, own in enumerate(self.sets):
            level = (len(own) - 1).bit_length()
            for band, factor in enumerate(_FACTORS):
                turned = own * factor
                at = int(turned.argmin())
                self.minima[level][band].setdefault(int(turned[at]), []).append(no)
                self.anchors.add(int(own[at]))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[[anchor & 0xFFFFF for anchor in self.anchors]] = True

    def retrieve(self, shingles: np.ndarray) -> set[int]:
        """Templates that collide with any window of a text."""
        # A window can only collide on an anchor, so windows without one are passed over.
        places = np.flatnonzero(self.likely[(shingles & np.uint64(0xFFFFF)).view(np.int64)])
        places = [at for at in places.tolist() if int(shingles[at]) in self.anchors]
        found: set[int] = set()
        reach, end = 1 << (self.levels - 1), 0
        for at in places:
            if at >= end:
                # Windows of the longest class that hold this place; later places inside are covered too.
                end = at + reach
                found |= self._collisions(shingles[max(0, at - reach):end + reach])
        return found

    def _collisions(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        for band, factor in enumerate(_FACTORS):
            least = shingles * factor
            for level in range(self.levels):
                half = 1 << level >> 1
                if half and len(least) > half:
                    least = np.minimum(least[:-half], least[half:])
                for value in self.minima[level][band].keys() & set(least.tolist()):
                    found.update(self.minima[level][band][value])
        return found

    def verify(self, no: int, shingles: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """(first shingle, last shingle, containment) of each notice: a stretch of about the template's length with enough of it."""
        own = self.sets[no]
        places = np.flatnonzero(np.isin(shingles, own))
        kinds = np.searchsorted(own, shingles[places])
        if len(np.unique(kinds)) >= least * len(own):
            yield from _notices(places.tolist(), kinds.tolist(), len(own), least, int(STRETCH * len(own)) + 1)


def _notices(places: list[int], kinds: list[int], size: int, least: float, reach: int) -> Iterator[tuple[int, int, float]]:
    """Stretches below ``reach`` that hold a share of at least ``least`` of ``size`` kinds, left to right, none overlapping.

    A stretch ends where its share is first at its highest.
    """
    at = 0
    while at < len(places):
        held: dict[int, int] = {}
        left, most, end, limit = at, 0, at, None
        for right in range(at, len(places)):
            if limit is not None and places[right] >= limit:
                break
            held[kinds[right]] = held.get(kinds[right], 0) + 1
            while places[right] - places[left] >= reach:
                held[kinds[left]] -= 1
                if not held[kinds[left]]:
                    del held[kinds[left]]
                left += 1
            if len(held) >= least * size and len(held) > most:
                limit = limit or places[left] + reach
                most, end, start = len(held), right, left
        if limit is None:
            return
        while kinds[start] in kinds[start + 1:end + 1]:
            start += 1
        yield places[start], places[end], most / size
        at = end + 1


@lru_cache(maxsize=1)
def _index() -> TemplateIndex:
    return TemplateIndex(TEMPLATES)


def scan_licenses(texts: list[bytes], containment: float = CONTAINMENT) -> Iterator[list[tuple]]:
    """(license, start, end, containment) of the notices in each text, by place; offsets count characters."""
    index = _index()
    for text, shingles in zip(texts, shingle_hashes(texts, SHINGLE_WORDS, LETTER_WORDS), strict=True):
        hits = [(first, last, no, share) for no in (index.retrieve(shingles) if len(shingles) else ())
                for first, last, share in index.verify(no, shingles, containment)]
        hits = _best(hits)
        words = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))] if hits else []
        yield [(index.names[no], words[first][0], words[min(last + SHINGLE_WORDS, len(words)) - 1][1], share)
               for first, last, no, share in hits]


def _best(hits: list[tuple]) -> list[tuple]:
    """Of notices that overlap, such as two versions of a license, the one held most fully."""
    kept: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (h[0], -h[3], h[2])):
        if kept and hit[0] <= kept[-1][1]:
            kept[-1] = max(kept[-1], hit, key=lambda h: (h[3], h[1] - h[0], -h[2]))
        else:
            kept.append(hit)
    return kept


def find_licenses(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with a column ``licenses``: array of (license, start, end, containment).

    Whole texts are scanned.  Null and empty texts give an empty array, repeated
    rows equal ones; a column already called ``licenses`` is replaced.
    """
    bound_batches(docs.sparkSession)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series(list(scan_licenses([bytes(t) for t in texts], containment)))

    scan.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return docs.withColumn("licenses", F.pandas_udf(scan, _HITS)(text_bytes()))


def licenses_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per document, the licenses its text states and where."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs)
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda s: s.license)))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), names.alias("licenses"),
                        F.transform("licenses", lambda s: F.concat_ws(":", s.license, s.start, s.end)).alias("spans"))
