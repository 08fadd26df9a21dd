"""Uniform samples of fixed size, the same however rows are ordered or spread over files.

Every row draws a lot from a hash of its content and a seed, and the smallest lots
win.  Samples of parts of a table merge into a sample of the whole, so each task
passes on no more than the sample's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOTS = float(1 << 53)


def _lots(copies: Column, most: int, seed: int, *content: str) -> Column:
    """The ``most`` smallest of ``copies`` independent exponential lots, ascending.

    The gaps between the sorted lots of n rows are exponential too, with rates n, n - 1
    and so on, so a row repeated a million times costs no more than one repeated ``most`` times.
    """
    def gap(no: Column) -> Column:
        even = (F.pmod(F.xxhash64(F.lit(seed), *content, no), F.lit(1 << 53)) + 1) / F.lit(_LOTS)
        return -F.ln(even) / (copies - no + 1)

    drawn = F.transform(F.sequence(F.lit(1).cast("long"), F.least(copies, F.lit(most).cast("long"))), gap)
    return F.transform(drawn, lambda _, at: F.aggregate(F.slice(drawn, 1, at + 1), F.lit(0.0), lambda a, b: a + b))


def _content(rows: DataFrame) -> list[Column]:
    """Expressions that differ between any two different rows; a hash passes over nulls, so where they are counts too."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return [*[F.to_json(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in rows.schema],
            *[F.isnull(f.name) for f in rows.schema]]


def uniform_sample(rows: DataFrame, size: int, seed: int, groups: Sequence[str] = (), fraction: float = 1.0,
                   counted_as: str | None = None) -> DataFrame:
    """``size`` rows of each group (all, if fewer), every row with the same chance; equal rows are separate ones.

    With a ``fraction`` below 1, each row first stays with that chance.  ``counted_as``
    names a column to add with the number of rows of the group.  Nulls are a group of their
    own.  Only hashes move between tasks until the sample is known; then its rows are
    fetched.  Rows are told apart by 128 bits of hashes over all columns.
    """
    if counted_as and not groups:
        raise ValueError("only groups are counted")
    marked = rows.withColumns({"_h1": F.xxhash64(F.lit(seed), *_content(rows)), "_h2": F.xxhash64(F.lit(~seed), *_content(rows))})
    alike = marked.groupBy(*groups, "_h1", "_h2").agg(F.count("*").alias("_copies"))
    drawn = alike.select(*groups, "_h1", "_h2", F.explode(_lots(F.col("_copies"), size, seed, "_h1", "_h2")).alias("_lot"))
    if fraction < 1:
        drawn = drawn.where(1 - F.exp(-F.col("_lot")) < fraction)
    lots = Window.partitionBy(*groups).orderBy("_lot", "_h1", "_h2")
    won = (drawn.withColumn("_rank", F.row_number().over(lots)).where(F.col("_rank") <= size)
           .groupBy(*groups, "_h1", "_h2").agg(F.count("*").alias("_taken")))
    if counted_as:
        of = alike.groupBy(*groups).agg(F.sum("_copies").alias(counted_as)).select(
            *[F.col(g).alias(f"_of_{g}") for g in groups], counted_as)
        same = F.lit(True)
        for group in groups:
            same &= F.col(group).eqNullSafe(F.col(f"_of_{group}"))
        won = won.join(of, same)
    fetched = won.select(F.col("_h1").alias("_w1"), F.col("_h2").alias("_w2"), "_taken", *([counted_as] if counted_as else []))
    found = marked.join(fetched, (F.col("_h1") == F.col("_w1")) & (F.col("_h2") == F.col("_w2")))
    # One of the equal rows, as often as it was drawn.
    kept = found.groupBy("_h1", "_h2").agg(F.any_value(F.struct(*rows.columns)).alias("_row"), F.any_value("_taken").alias("_taken"),
                                           *([F.any_value(counted_as).alias(counted_as)] if counted_as else []))
    return kept.select("_row", *([counted_as] if counted_as else []), F.explode(F.sequence(F.lit(1).cast("long"), "_taken"))).select(
        "_row.*", *([counted_as] if counted_as else []))
