"""Session settings and the shared work folder.

Jobs write intermediate tables (staged merges, per-run outputs, ledgers) under
the folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage.  A local session without that setting (a test, a laptop) gets a fresh
private folder, set once for the session; on a cluster it is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from urllib.parse import urlencode

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day labels and timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Settings the jobs rely on; applied only where the session leaves them unset.
JOB_DEFAULTS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one campaign can hold a tenth of all events).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Input splits sized so a task's rows fit comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "128m",
}


# Shuffle partitions to start from: about one per 64 MB of input.
SHUFFLE_BYTES_PER_PARTITION = 64 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The number that the last job set, to tell it from one that the session's owner set.
_SET_BY_JOB = "spark.lakeshape.initialPartitionNum"


def configure_jobs(spark: SparkSession, inputs: list[str] | None = None) -> None:
    """Apply :data:`JOB_DEFAULTS` where unset, and pin the session to UTC.

    With ``inputs``, adaptive execution starts its shuffles with about one
    partition per 64 MB of input (never fewer than the session's shuffle
    partitions), so partitions fit in executor memory at any input size;
    adaptive execution then coalesces the small ones.
    """
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    current = spark.conf.get(_INITIAL_PARTITIONS, None)
    if inputs and current in (None, spark.conf.get(_SET_BY_JOB, None)):
        total = sum(input_bytes(spark, path) for path in inputs)
        floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
        wanted = str(max(floor, total // SHUFFLE_BYTES_PER_PARTITION))
        spark.conf.set(_INITIAL_PARTITIONS, wanted)
        spark.conf.set(_SET_BY_JOB, wanted)
    pin_utc(spark)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """List many files or folders in 64 tasks, unless the session says otherwise.

    Left alone, Spark starts a task for each of up to 10,000 paths, and every task
    sends the driver far more than the names that it found.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, "64")


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist), from file metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    When a local session names none, a private folder is created and set as the
    session's checkpoint folder, so later calls and ``checkpoint()`` agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="lakeshape-")
        sc.setCheckpointDir(current)
        spark.conf.set(_CHECKPOINT_KEY, current)
    return current.rstrip("/")


# Schemes that Spark and the file systems of tasks name differently.
_TASK_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def task_location(spark: SparkSession, path: str) -> str:
    """The same place as ``path`` names for Spark, as a URI for :func:`file_store` in tasks.

    A path without a scheme lies on the cluster's default file system, which only the
    session knows, so call this before the tasks start.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(conf).makeQualified(p).toString()
    return task_uri(uri, conf.get("fs.s3a.endpoint"), conf.get("fs.s3a.endpoint.region"))


def task_uri(uri: str, endpoint: str | None = None, region: str | None = None) -> str:
    """A qualified URI in the words of the tasks' file systems; the endpoint and region hold for object stores."""
    scheme, colon, rest = uri.partition(":")
    known = _TASK_SCHEMES.get(scheme, scheme)
    options = {}
    if known == "s3":
        if endpoint:
            protocol, _, host = endpoint.rpartition("://")
            options = {"endpoint_override": host} | ({"scheme": protocol} if protocol else {})
        options |= {"region": region} if region else {}
    return f"{known}{colon}{rest}" + (f"?{urlencode(options)}" if options else "")


def file_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system behind a URI of :func:`task_location` (or a local path), for use in tasks, and the path on it."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return arrow_fs.LocalFileSystem(), uri
    return arrow_fs.FileSystem.from_uri(uri)


_made: set[str] = set()


def new_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for something that outlives its run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    path = new_path(spark, name)
    _made.add(path)
    return path


def drop_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete folders that this process got from :func:`scratch_path` and no longer reads."""
    for path in paths:
        if path not in _made:
            raise ValueError(f"{path} was not made by this run")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _made.remove(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the work folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` gives, written as :func:`staged` does; scratch folders made on the way to it are deleted.

    Not for use while another thread makes scratch folders.
    """
    before = set(_made)
    result = build()
    passed = _made - before
    out = staged(result, name)
    drop_scratch(spark, *passed)
    return out


def lake_table(spark: SparkSession, lake_dir: str, name: str):
    """Read one table of the lake folder (one Parquet dataset per table)."""
    return spark.read.parquet(f"{lake_dir.rstrip('/')}/{name}.parquet")
