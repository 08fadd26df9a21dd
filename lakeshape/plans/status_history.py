"""Status periods of orders, from their replicated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.timeparse import parse_mail_time
from lakeshape.operators.sequences import along, arrange
from lakeshape.plans.orders import VERSION_ORDER, documents
from lakeshape.session import lake_table, pin_utc

_STATUS = ["status_id", "status"]


def status_history(docs: DataFrame) -> DataFrame:
    """One row per status period: its number in the order, the status, and when it began and ended.

    A period is a longest run of versions with one status; a status that returns later
    begins a new one.  Versions go by replication order, then by status and date.
    Repeated rows change nothing, and an order with very many versions is spread over tasks.
    """
    versions = docs.where(F.col("id").isNotNull()).select("id", *VERSION_ORDER, *_STATUS, "date_modified").distinct()
    arranged = arrange(versions, ["id"], [*VERSION_ORDER, *_STATUS, "date_modified"])
    seen = along(arranged, ["id"], previous={"_before": F.struct(*_STATUS)})
    starts = seen.where(~F.col("_before").eqNullSafe(F.struct(*_STATUS))).withColumn("entered_at", parse_mail_time("date_modified"))
    periods = along(starts, ["id"], sums={"_ahead": F.lit(1)}, following={"_next": F.struct("entered_at")})
    return periods.select("id", (F.col("_ahead") + 1).cast("long").alias("period_no"), *_STATUS, "entered_at",
                          F.col("_next.entered_at").alias("left_at"))


def status_history_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The status periods of every order."""
    pin_utc(spark)
    return status_history(documents(lake_table(spark, lake_dir, "order_docs")))
