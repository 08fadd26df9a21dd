"""Round trips through the JSON Lines sinks and sources, and the new-files reader.

These jobs move the stored summary between layouts: appended plain JSON
Lines, one folder per first-send day, or one folder per campaign, and read
it back with the declared schema so no column or null is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshape.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_SCHEMA
from lakeshape.session import lake_table, pin_utc, scratch_path
from lakeshape.sinks.files import count_by_value, read_json, write_json
from lakeshape.plans.engagement import email_summary
from lakeshape.sinks.key_value import FileKeyValueTable, write_key_value
from lakeshape.sources.ledger import RunLedger


def _state(spark: SparkSession, lake_dir: str) -> DataFrame:
    pin_utc(spark)
    return lake_table(spark, lake_dir, "email_summary_state").select(*SUMMARY_COLUMNS)


def sink_json_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored summary appended to an empty JSON Lines folder and read back."""
    folder = scratch_path(spark, "summary-json")
    write_json(_state(spark, lake_dir), folder, mode="append")
    return read_json(spark, folder, SUMMARY_SCHEMA)


def sink_json_partitioned_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows per first-send day folder after writing the summary partitioned by that day.

    The counts are taken from the written folders (partition values recovered
    from folder names), not from the input.
    """
    folder = scratch_path(spark, "summary-by-day")
    write_json(_state(spark, lake_dir), folder, mode="overwrite", partition_by="earliest_sent_date")
    return count_by_value(read_json(spark, folder, SUMMARY_SCHEMA), "earliest_sent_date")


def scan_json_partitioned_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The summary written partitioned by campaign and read back, campaign recovered from folders."""
    folder = scratch_path(spark, "summary-by-campaign")
    write_json(_state(spark, lake_dir), folder, mode="overwrite", partition_by="emailCampaignId")
    return read_json(spark, folder, SUMMARY_SCHEMA)


def sink_dynamic_overwrite_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A day-partitioned summary after a dynamic overwrite with a fresh full summary.

    Only the day partitions present in the new rows are replaced; every other
    partition keeps its stored files untouched.
    """

    folder = scratch_path(spark, "summary-dynamic")
    write_json(_state(spark, lake_dir), folder, mode="overwrite", partition_by="earliest_sent_date")
    fresh = email_summary(lake_table(spark, lake_dir, "email_events"))
    write_json(fresh, folder, mode="overwrite", partition_by="earliest_sent_date", dynamic=True)
    return read_json(spark, folder, SUMMARY_SCHEMA)


def scan_new_files_query(spark: SparkSession, lake_dir: str,
                         job_name: str = "email_events_ingest") -> DataFrame:
    """Event rows of files no committed run of ``job_name`` has read.

    The rows are written to the run's own folder, then the run is committed
    so the next run skips these files; the result is read back from the
    run's folder, which stays stable after the commit.
    """

    pin_utc(spark)
    events = lake_table(spark, lake_dir, "email_events")
    ledger = RunLedger(spark, scratch_path(spark, "run-ledger"))
    ledger.adopt(lake_table(spark, lake_dir, "job_runs"))
    return read_new_files(spark, events, ledger, job_name, scratch_path(spark, "new-event-rows"))


def read_new_files(spark: SparkSession, rows: DataFrame, ledger, job_name: str,
                   batch_folder: str) -> DataFrame:
    """Rows of files unseen by ``job_name``, materialized to ``batch_folder``, run committed."""
    run_id, batch = ledger.claim_new(rows, job_name, batch_folder)
    ledger.commit(run_id, job_name)
    return batch


def sink_key_value_query(spark: SparkSession, lake_dir: str, capacity_per_sec: float = 10_000.0,
                         fraction: float = 0.95) -> DataFrame:
    """The full summary put into a key-value table keyed by (campaign, recipient), read back.

    Rows with a null key part are rejected by the writer.
    """

    pin_utc(spark)
    summary = email_summary(lake_table(spark, lake_dir, "email_events"))
    table = FileKeyValueTable(spark, scratch_path(spark, "summary-kv"), SUMMARY_KEYS)
    write_key_value(summary, table, SUMMARY_KEYS, capacity_per_sec, fraction,
                    rejects_path=scratch_path(spark, "summary-kv-rejects"))
    return table.read(spark, SUMMARY_SCHEMA)
