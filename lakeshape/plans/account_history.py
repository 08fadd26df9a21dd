"""Every version of each account in an export, for audits of the key-value load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.timeparse import parse_iso_time
from lakeshape.operators.sequences import along, arrange
from lakeshape.plans.accounts import records, valid_accounts
from lakeshape.schemas import ACCOUNT_FIELDS
from lakeshape.session import lake_table, pin_utc

_ORIGIN = ["file_modified_at", "source_file", "line_no"]


def account_history(accounts: DataFrame) -> DataFrame:
    """One row per distinct version of an account, numbered from 1 in the order in which the load ranks records.

    ``accounts`` holds valid records with their origin.  ``records`` counts the records of a version and
    ``source_file`` and ``line_no`` name the one ranked highest; ``is_loaded`` marks the version
    that the key-value load keeps.
    """
    versions = accounts.groupBy(*ACCOUNT_FIELDS).agg(F.count("*").alias("records"), F.max(F.struct(*_ORIGIN)).alias("_last"))
    versions = versions.select(*ACCOUNT_FIELDS, "records", parse_iso_time("updated_at").alias("_updated"), "_last.*")
    arranged = arrange(versions, ["account_id"], ["_updated", *_ORIGIN])
    numbered = along(arranged, ["account_id"], sums={"_ahead": F.lit(1)}, following={"_next": F.lit(1)})
    return numbered.select("account_id", (F.col("_ahead") + 1).cast("long").alias("version_no"), *ACCOUNT_FIELDS[1:], "records",
                           "source_file", "line_no", F.col("_next").isNull().alias("is_loaded"))


def account_history_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every valid version of each exported account."""
    pin_utc(spark)
    return account_history(valid_accounts(records(lake_table(spark, lake_dir, "export_lines"))))
