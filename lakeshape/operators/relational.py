"""Projections, filters, aggregates and set operations over flat tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; null never matches.

    Expressed as ``IN`` so the predicate reaches the file scan.
    """
    return df.where(F.col(column).isin(list(values)))


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select and reorder columns by name; a missing name is an analysis error."""
    return df.select(*names)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append (or replace) one computed column."""
    return df.withColumns({name: expr})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (nulls equal to nulls)."""
    return df.distinct()


def union_all(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=allow_missing)
    return out


def pivot_min_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str,
    values: Sequence[str],
    measure: str,
    max_name: str = "{}_latest_event_timestamp",
    min_name: str = "{}_earliest_event_timestamp",
) -> DataFrame:
    """Group by ``keys`` and pivot ``pivot`` into max and min of ``measure``.

    The pivot values are fixed, so a value absent from the data still gets its
    two (null) columns, and no extra job runs to discover them.  Written as
    conditional aggregates, the plan has one partial aggregation before the
    shuffle and one final aggregation after it: a key holding a large share of
    the rows is reduced to one row per task before it moves.
    """
    aggs = []
    for v in values:
        hit = F.col(pivot) == F.lit(v)
        aggs.append(F.max(F.when(hit, F.col(measure))).alias(max_name.format(v)))
        aggs.append(F.min(F.when(hit, F.col(measure))).alias(min_name.format(v)))
    return df.groupBy(*keys).agg(*aggs)


def group_min_max(
    df: DataFrame, keys: Sequence[str], max_columns: Sequence[str], min_columns: Sequence[str]
) -> DataFrame:
    """Per key, the max of ``max_columns`` and the min of ``min_columns``.

    Nulls are ignored; a null key part is a group of its own.  Both aggregates
    are idempotent and order-free, so merging partial results in any order,
    or the same part twice, gives the same table.
    """
    order = [c for c in df.columns if c in set(max_columns) | set(min_columns)]
    aggs = [
        (F.max(c) if c in set(max_columns) else F.min(c)).alias(c)
        for c in order
    ]
    return df.groupBy(*keys).agg(*aggs)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Uses ``max_by`` over a struct of all columns, an aggregate with a partial
    step, so a key holding a third of all rows is reduced on the map side
    instead of landing whole in one task as a window would.
    """
    cols = df.columns
    ranked = F.struct(*order)
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), ranked).alias("_w")
    return df.groupBy(*[F.col(k) for k in keys]).agg(winner).select("_w.*")


def table_transform(
    tables: Mapping[str, DataFrame],
    fn: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Apply a user function from named tables to named tables.

    The result is itself a mapping, so calls chain; ``pick`` selects one
    output by name.  The function only builds a plan on the driver.
    """
    out = fn(dict(tables))
    if not isinstance(out, Mapping):
        raise TypeError("a table transform must return a mapping of name to DataFrame")
    return dict(out)


def pick(tables: Mapping[str, DataFrame], name: str | None = None) -> DataFrame:
    """One table of a mapping by name (the first when no name is given)."""
    if name is None:
        name = next(iter(tables))
    return tables[name]
