"""Running sums and neighbouring rows along ordered groups of any size.

A window over a whole group puts all of its rows in one task.  Here the rows are
first sorted across tasks and written (:func:`arrange`).  A group then lies in
consecutive parts, and a boundary between two parts is crossed by one group at
most, so what a part has to know of the rows before and after it is a table of a
few rows a part (:func:`along`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.session import staged


def arrange(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` sorted across tasks by ``groups`` and ``order`` (nulls first), with their place in ``_part`` and ``_at``.

    Ties keep a fixed order from here on.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    # The number is stated, so that adaptive execution does not merge parts after they are numbered.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return staged(ranged.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "arranged")


def along(arranged: DataFrame, groups: Sequence[str], sums: Mapping[str, Column] | None = None,
          previous: Mapping[str, Column] | None = None, following: Mapping[str, Column] | None = None,
          highest: Mapping[str, Column] | None = None) -> DataFrame:
    """Add columns that depend on the other rows of the group.

    ``sums`` are totals over the rows ahead in the group (0 for the first),
    ``previous`` and ``following`` what an expression gives for the row before and
    after; make it a struct to tell a null value from a missing row.  ``highest`` are maxima
    over the rows ahead, null where there are none.  ``arranged`` is
    what :func:`arrange` gave, with any rows left out since.
    """
    sums, previous, following, highest = dict(sums or {}), dict(previous or {}), dict(following or {}), dict(highest or {})
    per_part = arranged.groupBy("_part", *groups).agg(
        *[F.sum(c).alias(n) for n, c in sums.items()], *[F.max_by(c, "_at").alias(n) for n, c in previous.items()],
        *[F.min_by(c, "_at").alias(n) for n, c in following.items()], *[F.max(c).alias(n) for n, c in highest.items()], F.count("*").alias("_rows"))
    parts = Window.partitionBy(*groups)
    in_order = parts.orderBy("_part")
    ahead = in_order.rowsBetween(Window.unboundedPreceding, -1)
    crossing = per_part.withColumn("_parts", F.count("*").over(parts)).where("_parts > 1").select(
        F.col("_part").alias("_of_part"), *[F.col(g).alias(f"_of_{g}") for g in groups],
        *[F.sum(n).over(ahead).alias(f"_far_{n}") for n in sums], *[F.lag(n).over(in_order).alias(f"_far_{n}") for n in previous],
        *[F.lead(n).over(in_order).alias(f"_far_{n}") for n in following], *[F.max(n).over(ahead).alias(f"_far_{n}") for n in highest])
    same = F.col("_part") == F.col("_of_part")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_of_{group}"))

    here = Window.partitionBy("_part", *groups).orderBy("_at")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    near = arranged.withColumns({
        **{n: F.coalesce(F.sum(c).over(before), F.lit(0)) for n, c in sums.items()},
        **{n: F.lag(c).over(here) for n, c in previous.items()}, **{n: F.lead(c).over(here) for n, c in following.items()},
        **{n: F.max(c).over(before) for n, c in highest.items()}})
    # At most two rows for each part.
    joined = near.join(F.broadcast(crossing), same, "left")
    return joined.withColumns({
        **{n: F.col(n) + F.coalesce(f"_far_{n}", F.lit(0)) for n in sums},
        **{n: F.coalesce(n, f"_far_{n}") for n in (*previous, *following)},
        **{n: F.greatest(n, f"_far_{n}") for n in highest}}).select(*near.columns)
