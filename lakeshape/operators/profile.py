"""Which fields documents hold, at any depth, with their types and how often they occur.

The profile of a part of the data is a small table with one row per path and type, and
profiles of parts merge by sums and minima: each task passes on its own, so one pass
over the documents finds every field, declared or not.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = "path string, type string, documents long, occurrences long, example_file string"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def _walk(value, path: str, found: dict[tuple[str, str], int]) -> None:
    """Count the values below ``value``; nulls count as absent."""
    if isinstance(value, dict):
        below: Iterable = ((f"{path}.{name}" if path else name, x) for name, x in value.items())
    elif isinstance(value, list):
        below = ((f"{path}[]", x) for x in value)
    else:
        return
    for place, x in below:
        if x is not None:
            key = place, _TYPES[type(x)]
            found[key] = found.get(key, 0) + 1
            _walk(x, place, found)


def field_profile(texts: DataFrame) -> DataFrame:
    """Profile of JSON documents given as ``document`` (text) and ``file``.

    ``path`` names a place by field names joined with dots, ``[]`` standing for the elements
    of an array; ``type`` is object, array, string, number or boolean.  ``documents`` counts the
    documents with at least one such value, ``occurrences`` the values; ``example_file`` is the
    smallest file name among those documents.  Null and unreadable texts are passed over.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], list] = {}
        for batch in batches:
            for text, file in zip(batch["document"], batch["file"], strict=True):
                found: dict[tuple[str, str], int] = {}
                try:
                    _walk(json.loads(text), "", found)
                except ValueError:
                    continue
                for key, n in found.items():
                    row = seen.setdefault(key, [0, 0, None])
                    row[0] += 1
                    row[1] += n
                    row[2] = file if row[2] is None or file is not None and file < row[2] else row[2]
        if seen:
            yield pd.DataFrame([(*key, *row) for key, row in seen.items()],
                               columns=["path", "type", "documents", "occurrences", "example_file"])

    parts = texts.where(F.col("document").isNotNull()).select("document", "file").mapInPandas(profile, PROFILE_SCHEMA)
    return parts.groupBy("path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"), F.min("example_file").alias("example_file"))


def as_json(rows: DataFrame) -> Column:
    """A typed row as JSON text, every non-null value kept and numbers always written as numbers."""
    return F.to_json(F.struct(*[_finite(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema]))


def _finite(value: Column, kind: T.DataType) -> Column:
    # JSON has no NaN or infinity; Spark would write them as text.
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(0.0)).otherwise(value)
    if isinstance(kind, T.ArrayType) and _has_fractions(kind):
        return F.transform(value, lambda x: _finite(x, kind.elementType))
    if isinstance(kind, T.StructType) and _has_fractions(kind):
        return F.when(value.isNotNull(), F.struct(*[_finite(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def _has_fractions(kind: T.DataType) -> bool:
    return any(name in kind.simpleString() for name in ("double", "float"))


def schema_paths(schema: T.StructType) -> set[str]:
    """The paths that a declared schema covers, written as in a profile."""
    def below(kind: T.DataType, path: str) -> Iterator[str]:
        if isinstance(kind, T.StructType):
            for f in kind:
                place = f"{path}.{f.name}" if path else f.name
                yield place
                yield from below(f.dataType, place)
        elif isinstance(kind, T.ArrayType):
            yield f"{path}[]"
            yield from below(kind.elementType, f"{path}[]")

    return set(below(schema, ""))
