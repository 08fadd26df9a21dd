"""Account export loads: CSV files into a key-value table keyed by account id.

Export files hold CSV records of eight fields (account_id, email, full_name,
country_code, plan, balance, updated_at, notes), a few files with a header
line.  Quoted fields may hold commas, doubled quotes and line breaks, so
records are assembled from numbered lines first (see
:mod:`lakeshape.operators.records`).

A record is loaded when it has exactly eight fields, a non-empty account id
and is not a header.  For an account id found in several records, the one
updated last wins (then the newest file, then the greatest file name, then
the greatest line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.csvfields import parse_fields
from lakeshape.functions.timeparse import parse_iso_time
from lakeshape.operators.records import csv_records
from lakeshape.schemas import ACCOUNT_FIELDS
from lakeshape.session import configure_jobs, drop_scratch, lake_table, pin_utc, scratch_path
from lakeshape.sinks.files import read_json, write_json
from lakeshape.sinks.key_value import FileKeyValueTable, write_key_value
from lakeshape.sources.files import read_csv_lines
from lakeshape.sources.ledger import RunLedger

ACCOUNT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ACCOUNT_FIELDS])
DEFAULT_CAPACITY = 10_000.0
WRITE_SHARE = 0.95


def records(lines: DataFrame) -> DataFrame:
    """CSV records of export lines, with stored fields (``fields``) and raw text (``record``)."""
    recs = csv_records(lines.select("source_file", "line_no", "line", "file_modified_at"))
    return recs.withColumn("fields", parse_fields(F.col("record")))


def positional_columns(recs: DataFrame, width: int = 8) -> DataFrame:
    """Records as ``_c0`` .. ``_c{width-1}``, text as stored; missing fields null, extra dropped."""
    return recs.select("source_file", "line_no",
                       *[F.get(F.col("fields"), i).alias(f"_c{i}") for i in range(width)])


def reject_reason(recs: DataFrame) -> F.Column:
    """Why a record is not loaded (header, field_count, empty_key), or null when it is."""
    first = F.get(F.col("fields"), 0)
    return (F.when(first == "account_id", F.lit("header"))
            .when(F.size("fields") != len(ACCOUNT_FIELDS), F.lit("field_count"))
            .when(F.coalesce(first, F.lit("")) == "", F.lit("empty_key")))


def rejected(recs: DataFrame) -> DataFrame:
    """Records the load skips: headers, wrong field counts, empty account ids."""
    return (recs.select("source_file", "line_no", reject_reason(recs).alias("reason"),
                        F.col("record").alias("raw"))
            .where(F.col("reason").isNotNull()))


def valid_accounts(recs: DataFrame) -> DataFrame:
    """Loadable records as the eight account fields (text, empty as null) plus their origin."""
    ok = recs.where(reject_reason(recs).isNull())
    return ok.select(*[F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(f)
                       for i, f in enumerate(ACCOUNT_FIELDS)],
                     "source_file", "line_no", "file_modified_at")


# Winner of a repeated account id: latest update (unparseable or null counts
# earliest, as null sorts first), then newest file, greatest file name, greatest line.
def winner_order() -> list[F.Column]:
    """Ordering that picks the winning record of a repeated account id."""
    return [parse_iso_time("updated_at"), F.col("file_modified_at"), F.col("source_file"),
            F.col("line_no")]


def key_conflicts(accounts: DataFrame) -> DataFrame:
    """Account ids in more than one valid record: record and distinct-version counts."""
    version = F.struct(*ACCOUNT_FIELDS)
    return (accounts.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(version).alias("versions"))
            .where(F.col("records") >= 2))


def load(spark: SparkSession, accounts: DataFrame, table: FileKeyValueTable,
         capacity_per_sec: float = DEFAULT_CAPACITY) -> int:
    """Put the winning record of each account id into ``table``; returns items written."""
    return write_key_value(accounts, table, ["account_id"], capacity_per_sec, WRITE_SHARE,
                           order=winner_order(), columns=ACCOUNT_FIELDS)


def run_csv_to_key_value(spark: SparkSession, job_name: str, input_root: str, table_path: str,
                         quarantine: str, capacity_per_sec: float = DEFAULT_CAPACITY, table=None,
                         ledger_path: str | None = None) -> int:
    """Job: CSV files at any depth under ``input_root`` into a key-value table.

    ``table`` is the store's client (see ``FileKeyValueTable`` for the calls it
    needs); without one, items go to the file-backed table at ``table_path``.
    With a run ledger at ``ledger_path``, only files that no committed run of
    ``job_name`` has read are loaded.
    """

    configure_jobs(spark, [input_root])
    spark.sparkContext.setJobGroup(job_name, "account export load")
    table = table or FileKeyValueTable(spark, table_path, ["account_id"])
    if not ledger_path:
        return load_with_quarantine(spark, records(read_csv_lines(spark, input_root)), table, quarantine, capacity_per_sec)
    ledger = RunLedger(spark, ledger_path)
    new = ledger.new_files(input_root, job_name, lambda paths: read_csv_lines(spark, input_root, paths))
    run_id, new = ledger.claim_new(new, job_name, scratch_path(spark, f"{job_name}-batch"))
    written = load_with_quarantine(spark, records(new), table, quarantine, capacity_per_sec)
    ledger.commit(run_id, job_name)
    return written


def load_with_quarantine(spark: SparkSession, recs: DataFrame, table, quarantine: str,
                         capacity_per_sec: float = DEFAULT_CAPACITY) -> int:
    """Load the valid records and append the others to ``quarantine``; returns items written.

    Records are assembled once and staged, since both parts read them.  Only rejected ones
    are needed as text too.
    """
    folder = scratch_path(spark, "accounts-records")
    recs = recs.withColumn("record", F.when(reject_reason(recs).isNotNull(), F.col("record")))
    recs.write.parquet(folder)
    recs = spark.read.schema(recs.schema).parquet(folder)
    write_json(rejected(recs), quarantine, mode="append")
    written = load(spark, valid_accounts(recs), table, capacity_per_sec)
    drop_scratch(spark, folder)
    return written


# ---------------------------------------------------------------------------
# Lake-table queries, (spark, lake_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _records(spark: SparkSession, lake_dir: str) -> DataFrame:
    pin_utc(spark)
    return records(lake_table(spark, lake_dir, "export_lines"))


def scan_csv_recursive_query(spark, lake_dir):
    """Every CSV record, header lines included, as eight text columns."""
    return positional_columns(_records(spark, lake_dir))


def csv_rejects_query(spark, lake_dir):
    """Records the load skips, with a reason each; also written to a quarantine folder."""
    bad = rejected(_records(spark, lake_dir))
    folder = scratch_path(spark, "accounts-quarantine")
    write_json(bad, folder, mode="overwrite")
    return read_json(spark, folder, bad.schema)


def csv_key_conflicts_query(spark, lake_dir):
    """Account ids found in more than one valid record, before loading."""
    return key_conflicts(valid_accounts(_records(spark, lake_dir)))


def csv_to_key_value_query(spark, lake_dir, capacity_per_sec: float = DEFAULT_CAPACITY):
    """The key-value table's items after loading every export file."""
    table = FileKeyValueTable(spark, scratch_path(spark, "accounts-kv"), ["account_id"])
    load_with_quarantine(spark, _records(spark, lake_dir), table, scratch_path(spark, "accounts-quarantine"), capacity_per_sec)
    return table.read(spark, ACCOUNT_SCHEMA)


def csv_incremental_key_value_query(spark, lake_dir, job_name: str = "accounts_kv_load",
                                    capacity_per_sec: float = DEFAULT_CAPACITY):
    """Items written by a load of only the export files no committed load has read.

    The run is recorded with its files and committed after all writes.
    """

    pin_utc(spark)
    ledger = RunLedger(spark, scratch_path(spark, "run-ledger"))
    ledger.adopt(lake_table(spark, lake_dir, "job_runs"))
    run_id, new_lines = ledger.claim_new(lake_table(spark, lake_dir, "export_lines"), job_name,
                                         scratch_path(spark, f"{job_name}-batch"))
    table = FileKeyValueTable(spark, scratch_path(spark, "accounts-kv"), ["account_id"])
    load(spark, valid_accounts(records(new_lines)), table, capacity_per_sec)
    ledger.commit(run_id, job_name)
    return table.read(spark, ACCOUNT_SCHEMA)
