"""Which input files the jobs have read, by job and landing day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import lake_table, pin_utc

# The table that each ingest job reads.
JOB_INPUTS = {"email_events_ingest": "email_events", "orders_normalize": "order_docs", "accounts_kv_load": "export_lines"}


def file_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Files of the input table of each job: their rows and the UTC day on which they landed.

    Each table is scanned once, for two columns, and reduced to its files in every task.
    """
    parts = [table.groupBy("source_file").agg(F.count("*").alias("rows"), F.to_date(F.max("file_modified_at")).alias("landed_on"))
             .select(F.lit(job).alias("job_name"), "source_file", "landed_on", "rows") for job, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_coverage(inventory: DataFrame, runs: DataFrame) -> DataFrame:
    """Files read and not read per job and landing day, so that missed days can be filled in.

    ``runs`` has ``run_id``, ``job_name``, ``status`` and the ``files`` of each run; only
    successful runs count, each once for a file.  Listed files that no longer exist are passed over.
    """
    listed = (runs.where("status = 'SUCCEEDED'").select("job_name", "run_id", F.explode("files").alias("source_file")).distinct()
              .groupBy("job_name", "source_file").agg(F.count("*").alias("runs")))
    files = inventory.join(listed, ["job_name", "source_file"], "left").withColumn("runs", F.coalesce("runs", F.lit(0)))
    return files.groupBy("job_name", "landed_on").agg(
        F.count("*").alias("files"), F.count_if(F.col("runs") > 0).alias("files_read"), F.count_if(F.col("runs") == 0).alias("files_unread"),
        F.count_if(F.col("runs") > 1).alias("files_reread"),
        F.sum(F.when(F.col("runs") == 0, F.col("rows")).otherwise(0)).alias("rows_unread"))


def ingest_coverage_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Coverage of the three ingest jobs."""
    pin_utc(spark)
    tables = {job: lake_table(spark, lake_dir, table) for job, table in JOB_INPUTS.items()}
    return ingest_coverage(file_inventory(tables), lake_table(spark, lake_dir, "job_runs"))
