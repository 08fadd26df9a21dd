"""Run ledger: which files each run of each job has read, and how it ended.

The ledger is two tables under one folder:

* ``runs`` - one row per run and outcome (``run_id``, ``job_name``,
  ``run_date``, ``started_at``, ``ended_at``, ``status``);
* ``run_files`` - one row per (run, file read).

Files are kept one per row rather than as an array per run, so recording a
run's files is a distributed write and looking files up is a join; no file
list passes through the Spark driver.  A run counts only once a ``SUCCEEDED``
row is committed, after all of its outputs are written: files of failed or
stopped runs are read again by the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.schemas import JOB_RUN_SCHEMA
from lakeshape.sources.files import list_files, path_exists

RUN_SCHEMA = T.StructType([f for f in JOB_RUN_SCHEMA.fields if f.name != "files"]
                          + [T.StructField("batch", T.StringType())])
RUN_FILE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("job_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
])


class RunLedger:
    """The run ledger stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _runs_path(self) -> str:
        return f"{self.path}/runs"

    @property
    def _files_path(self) -> str:
        return f"{self.path}/run_files"

    def adopt(self, job_runs: DataFrame) -> None:
        """Start a new ledger from an existing runs table that lists files as arrays.

        The ledger folder must not hold a ledger yet; nothing is replaced.
        """
        runs = job_runs.withColumn("batch", F.lit(None).cast("string"))
        runs.select(*RUN_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(self._runs_path)
        (job_runs.select("run_id", "job_name", F.explode("files").alias("source_file"))
         .write.mode("errorifexists").parquet(self._files_path))

    def runs(self) -> DataFrame:
        """Every recorded run status row."""
        if not path_exists(self.spark, self._runs_path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self._runs_path)

    def run_files(self) -> DataFrame:
        """Every (run, file read) row."""
        if not path_exists(self.spark, self._files_path):
            return self.spark.createDataFrame([], RUN_FILE_SCHEMA)
        return self.spark.read.schema(RUN_FILE_SCHEMA).parquet(self._files_path)

    def seen_files(self, job_name: str) -> DataFrame:
        """Distinct files read by committed (``SUCCEEDED``) runs of ``job_name``."""
        ok = (self.runs().where((F.col("job_name") == job_name) & (F.col("status") == "SUCCEEDED"))
              .select("run_id"))
        files = self.run_files().where(F.col("job_name") == job_name)
        return files.join(ok, "run_id", "left_semi").select("source_file").distinct()

    def unseen(self, rows: DataFrame, job_name: str, file_column: str = "source_file") -> DataFrame:
        """Rows of ``rows`` whose file no committed run of ``job_name`` has read.

        An anti-join on the file name: listed files that no longer exist
        simply match nothing.
        """
        seen = self.seen_files(job_name).withColumnRenamed("source_file", "_seen_file")
        return rows.join(seen, rows[file_column] == seen["_seen_file"], "left_anti")

    def new_files(self, root: str, job_name: str, read: Callable[[list[str]], DataFrame]) -> DataFrame:
        """What ``read`` gives for the files below ``root`` that no committed run of ``job_name`` has read.

        Files already read are only listed, not opened.  The list of new ones
        is no longer than the one that Spark keeps to plan the scan.
        """
        paths = [r.path for r in self.unseen(list_files(self.spark, root), job_name).select("path").collect()]
        return read(paths) if paths else read([root]).where(F.lit(False))

    def claim_new(self, rows: DataFrame, job_name: str, batch_folder: str,
                  file_column: str = "source_file") -> tuple[int, DataFrame]:
        """Start (or resume) a run over the rows of files not yet read by ``job_name``.

        The rows are written to ``batch_folder`` first, so the run works on a
        fixed input that later commits cannot change, and the files are
        recorded for the run.  If an earlier run of the job stopped after its
        batch was written but before it committed, that run and its batch are
        resumed instead, so no file is read from the source twice.  Returns
        the run id and the batch as read back; the caller commits once its
        outputs are written.
        """
        resumable = self._open_run(job_name)
        if resumable is not None:
            run_id, folder = resumable
            return run_id, self.spark.read.parquet(folder).select(*rows.columns)
        new = self.unseen(rows, job_name, file_column)
        run_id = self.begin(job_name)
        new.write.mode("overwrite").parquet(batch_folder)
        batch = self.spark.read.parquet(batch_folder).select(*rows.columns)
        self.record_files(run_id, job_name, batch.select(file_column), file_column)
        self._append_run(run_id, job_name, None, "RUNNING", ended=False, batch=batch_folder)
        return run_id, batch

    def _open_run(self, job_name: str):
        """The latest run of ``job_name`` whose batch is written but which never ended."""
        runs = self.runs().where(F.col("job_name") == job_name)
        ended = (F.col("status") != "RUNNING").cast("int")
        last = runs.groupBy("run_id").agg(
            F.max_by(F.struct("status", "batch"),
                     F.struct(ended, F.col("batch").isNotNull(), "started_at")).alias("s"))
        open_runs = last.where((F.col("s.status") == "RUNNING") & F.col("s.batch").isNotNull())
        found = open_runs.agg(F.max_by(F.struct("run_id", "s.batch"), F.col("run_id")).alias("r")).first()[0]
        if found is None or not path_exists(self.spark, found[1]):
            return None
        return int(found[0]), found[1]

    def begin(self, job_name: str, run_date: dt.date | None = None) -> int:
        """Start a run: pick its id (one past the largest id) and record it as RUNNING."""
        last = self.runs().agg(F.max("run_id")).first()[0]
        run_id = int(last or 0) + 1
        self._append_run(run_id, job_name, run_date, "RUNNING", ended=False)
        return run_id

    def record_files(self, run_id: int, job_name: str, files: DataFrame,
                     file_column: str = "source_file") -> None:
        """Record the distinct files a run reads; written by the executors."""
        (files.select(F.lit(run_id).cast("bigint").alias("run_id"),
                      F.lit(job_name).alias("job_name"),
                      F.col(file_column).alias("source_file"))
         .distinct().write.mode("append").parquet(self._files_path))

    def commit(self, run_id: int, job_name: str, run_date: dt.date | None = None) -> None:
        """Mark a run SUCCEEDED; only now do its files count as read."""
        self._append_run(run_id, job_name, run_date, "SUCCEEDED", ended=True)

    def fail(self, run_id: int, job_name: str, run_date: dt.date | None = None) -> None:
        """Mark a run FAILED; its files will be read again by the next run."""
        self._append_run(run_id, job_name, run_date, "FAILED", ended=True)

    def _append_run(self, run_id: int, job_name: str, run_date, status: str, ended: bool,
                    batch: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        day = run_date or now.date()
        row = [(run_id, job_name, day, now, now if ended else None, status, batch)]
        self.spark.createDataFrame(row, RUN_SCHEMA).write.mode("append").parquet(self._runs_path)
