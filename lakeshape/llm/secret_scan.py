"""Finds credentials in texts: known forms, and random strings by token efficiency.

Text that people write packs into few tokens of a byte-pair vocabulary; random
strings do not.  A string with few characters per token is therefore likely
generated, and, once digests and identifiers are set aside, likely a secret.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.staging import bound_batches
from lakeshape.llm.token_store import default_tokenizer
from lakeshape.session import lake_table

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
CHARS_PER_TOKEN = 2.2

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# Digests (md5, sha1, sha2 lengths) and UUIDs are random but public.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
# Parts that names, paths, dates and catalogue numbers are made of: words, numbers, and a word or number with a short other half.
_READABLE = re.compile(r"[A-Za-z]?[a-z]*[0-9]*|[A-Z]+[0-9]*|[0-9]+[a-z]{0,4}|0x[0-9a-f]+")
_SEPARATORS = re.compile("[/_=-]+")
_FEWEST_OPAQUE = 16
# The split that goes with the rank file.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONGEST_SAMPLE = 4096


@lru_cache(maxsize=1)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


def opaque_parts(value: str) -> list[str]:
    """The parts of a string between separators that are no plain words or numbers.

    Four or more groups of one length, as in product keys, are opaque as a whole.
    """
    parts = [part for part in _SEPARATORS.split(value) if part]
    if len(parts) > 3 and len(parts[0]) > 4 and len(set(map(len, parts))) == 1:
        return parts
    return [part for part in parts if not _READABLE.fullmatch(part)]


def is_random(value: str, encoding, chars_per_token: float) -> bool:
    """Whether the opaque parts of a string pack worse than ``chars_per_token``, and it is no digest or UUID.

    Fewer than 16 opaque characters are no secret.  Strings are measured in
    pieces, all of which count, so cost stays linear.
    """
    if _KNOWN.fullmatch(value):
        return False
    parts = opaque_parts(value)
    size = sum(map(len, parts))
    if size < _FEWEST_OPAQUE:
        return False
    pieces = (part[at:at + _LONGEST_SAMPLE] for part in parts for at in range(0, len(part), _LONGEST_SAMPLE))
    return size < chars_per_token * sum(len(encoding.encode_ordinary(piece)) for piece in pieces)


def secret_spans(text: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in _OPAQUE.finditer(text) if is_random(m[0], encoding, chars_per_token)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, rank_file: str, chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with a column ``secrets``: array of (kind, start, end), character offsets.

    Texts are scanned whole.  Null and empty texts give an empty array, repeated
    rows equal ones; a column already called ``secrets`` is replaced.
    """
    bound_batches(docs.sparkSession)
    @F.pandas_udf("array<struct<kind:string, start:int, end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(rank_file)
        for texts in batches:
            yield pd.Series([secret_spans(t or "", encoding, chars_per_token) for t in texts])

    return docs.withColumn("secrets", scan(F.coalesce("text", F.lit(""))))


def count_of(spans: str, kind: str):
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def joined_spans(spans: str):
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per document, counts of the known secret forms and all spans found."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, default_tokenizer("byte_bpe_50k.tiktoken")).select(
        "doc_id", "secrets", F.filter("secrets", lambda s: s.kind != "random").alias("base"))
    counts = [count_of("base", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"),
                        joined_spans("secrets").alias("spans"))
