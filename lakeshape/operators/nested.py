"""Operators over nested documents: arrays of structs and structs.

All are plain projections and generators (``explode``, ``inline``): no
shuffle, no Python, and they pipeline inside the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_array(df: DataFrame, array: str, carry: Sequence[str], as_name: str = "element") -> DataFrame:
    """One row per element of ``array`` beside the ``carry`` columns.

    A null or empty array gives no row; a null element gives a row whose
    element is null.
    """
    return df.select(*carry, F.explode(F.col(array)).alias(as_name))


def expand_struct(df: DataFrame, struct: str, carry: Sequence[str],
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Promote the fields of struct column ``struct`` to columns beside ``carry``.

    ``fields`` picks and orders the promoted fields (all of them by default).
    A null struct gives null in every promoted column; the row stays.
    """
    if fields is None:
        return df.select(*carry, f"{struct}.*")
    return df.select(*carry, *[F.col(f"{struct}.{f}").alias(f) for f in fields])


def flatten_struct(df: DataFrame, struct: str, carry: Sequence[str],
                   fields: Sequence[str] | None = None) -> DataFrame:
    """One row per input row with ``struct``'s fields as columns, even when it is null."""
    return expand_struct(df, struct, carry, fields)


def unnest(df: DataFrame, array: str, carry: Sequence[str],
           fields: Sequence[str] | None = None, element: str = "_element") -> DataFrame:
    """Explode ``array`` and promote its element fields beside ``carry`` in one step."""
    return expand_struct(explode_array(df, array, carry, element), element, carry, fields)


def unnest_keep_parent(df: DataFrame, array: str, element: str = "pr_struct",
                       prefix: str | None = None) -> DataFrame:
    """One row per element with every parent column, the element, and its fields.

    An element field whose name equals a parent column (or the element
    column) is renamed ``<prefix>_<field>`` (``prefix`` defaults to the array's
    name), since a table cannot hold two columns of one name.
    """
    prefix = prefix or array
    element_type = df.schema[array].dataType.elementType
    taken = set(df.columns) | {element}
    exploded = df.select("*", F.explode(F.col(array)).alias(element))
    promoted = [
        F.col(f"{element}.{f.name}").alias(f"{prefix}_{f.name}" if f.name in taken else f.name)
        for f in element_type.fields
    ]
    return exploded.select(*[F.col(c) for c in df.columns], F.col(element), *promoted)


def select_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep an allow-list of top-level fields in list order, skipping absent names."""
    present = set(df.columns)
    return df.select(*[p for p in paths if p in present])


def _prune(expr: Column, dtype: T.DataType, tree: dict) -> tuple[Column, T.DataType]:
    """Cut ``expr`` of type ``dtype`` down to the paths in ``tree``, nulls kept."""
    if isinstance(dtype, T.ArrayType):
        inner_type = dtype.elementType
        probe = _prune(F.lit(None), inner_type, tree)[1]
        return (F.transform(expr, lambda x: _prune(x, inner_type, tree)[0]),
                T.ArrayType(probe))
    if isinstance(dtype, T.StructType):
        fields, types = [], []
        for f in dtype.fields:
            if f.name not in tree:
                continue
            sub = tree[f.name]
            if sub:
                col, t = _prune(expr[f.name], f.dataType, sub)
            else:
                col, t = expr[f.name], f.dataType
            fields.append(col.alias(f.name))
            types.append(T.StructField(f.name, t))
        built = F.struct(*fields)
        return F.when(expr.isNotNull(), built), T.StructType(types)
    return expr, dtype


def select_nested_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep dotted paths, reaching through arrays of structs and preserving nesting.

    ``["id", "products.sku", "products.applied_discounts.code"]`` keeps ``id``
    and, for every ``products`` element in order, a struct of ``sku`` and of
    ``applied_discounts`` cut to ``code``.  Null arrays, empty arrays and null
    elements stay as they are at every level.  Paths the data lacks are
    skipped; top-level columns keep the order in which they first appear.
    """
    tree: dict = {}
    order: list[str] = []
    for p in paths:
        node = tree
        parts = p.split(".")
        if parts[0] not in order:
            order.append(parts[0])
        for part in parts:
            node = node.setdefault(part, {})
    schema = df.schema
    out = []
    for top in order:
        if top not in schema.fieldNames():
            continue
        sub = tree[top]
        if not sub:
            out.append(F.col(top))
        else:
            col, _ = _prune(F.col(top), schema[top].dataType, sub)
            out.append(col.alias(top))
    return df.select(*out)


def project_array_field(df: DataFrame, array: str, fields: Sequence[str],
                        carry: Sequence[str] = ()) -> DataFrame:
    """Pull fields through an array of structs: one parallel array per field.

    A null element gives a null entry, a null array gives a null array and an
    empty array an empty one; rows are not multiplied.
    """
    return df.select(*[F.col(f"{array}.{f}").alias(f) for f in fields], *carry)
