"""How rows and texts reach the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def shielded(rows: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``rows`` with all columns but the ``used`` ones renamed out of an operator's way, and the way back.

    The second result takes what the operator made of the rows and gives their own
    columns again, under their names and in their order, then the ``added`` ones.
    """
    names = {c: c if c in used else f"__own_{no}" for no, c in enumerate(rows.columns)}

    def restored(out: DataFrame, *added: Column) -> DataFrame:
        return out.select(*[F.col(name).alias(c) for c, name in names.items()], *added)

    return rows.toDF(*names.values()), restored
