"""Writing rows to a key-value table at a capped share of its write capacity.

The writer is a Spark job: rows with a null key part are set aside, keys are
made unique (the row last in the caller's ordering wins), rows are hash
partitioned on the key, and each task writes its partition through a client
while pacing itself to ``capacity * fraction / partitions`` items per second.
Tasks that run at the same time therefore never exceed the budget together.

Writes are puts: an equal key replaces the item.  A retried task writes the
same items again, which changes nothing, and because keys are unique and
each key lives in one partition no key is written twice by one load.

``FileKeyValueTable`` is a key-value table kept in files, for tests and
local runs; a deployment passes a client for its own store with the same
``open_writer`` interface.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.session import drop_scratch, file_store, scratch_path, task_location

WRITE_BATCH = 25


class Pacer:
    """Keeps a task at or below ``rate`` items per second.

    Time that passed unused is not made up for later.
    """

    def __init__(self, rate: float):
        self.rate = rate
        self.due = time.monotonic()

    def admit(self, n: int) -> None:
        """Wait until ``n`` more items fit under the rate."""
        if self.rate <= 0:
            return
        self.due = max(self.due, time.monotonic()) + n / self.rate
        time.sleep(max(0.0, self.due - time.monotonic()))


class FileKeyValueTable:
    """A key-value table kept as JSON Lines files under ``path``, any path that Spark can write to.

    Each load writes one file per task, named by the load and the partition,
    replaced atomically on a retry.  Reading resolves every key to the item
    of the latest load that wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.folder = task_location(spark, f"{self.path}/items")
        self.keys = list(keys)

    def open_writer(self, load_seq: int, partition: int) -> "_FileWriter":
        """A writer for one task of one load."""
        return _FileWriter(self.folder, load_seq, partition)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table's items: for each key, the item of the latest load."""
        # Imported here: this class is shipped to Python workers by value, and
        # its methods' globals travel with it.
        from lakeshape.operators.relational import latest_per_key

        full = T.StructType(schema.fields + [T.StructField("_load_seq", T.LongType())])
        items = spark.read.schema(full).json(f"{self.path}/items")
        latest = latest_per_key(items, self.keys, [F.col("_load_seq")])
        return latest.select(*schema.fieldNames())


class _FileWriter:
    def __init__(self, folder: str, load_seq: int, partition: int):
        self.store, folder = file_store(folder)
        self.store.create_dir(folder, recursive=True)
        self.final = f"{folder}/load-{load_seq}-part-{partition:05d}.jsonl"
        self.tmp = f"{self.final}.{uuid.uuid4().hex}.tmp"
        self.load_seq = load_seq
        self.out = self.store.open_output_stream(self.tmp)

    def put(self, items: list[str]) -> None:
        """Put items given as JSON objects (one text per item); the load number is stamped on."""
        stamp = f'"_load_seq":{self.load_seq}}}\n'
        lines = [item[:-1] + ("" if item == "{}" else ",") + stamp for item in items]
        self.out.write("".join(lines).encode())

    def close(self) -> None:
        self.out.close()
        self.store.move(self.tmp, self.final)


def _ship_by_value(table) -> None:
    """Send the writer's code to Python workers inside the task, not as an import.

    Workers then need neither this package nor the client's module installed.
    """
    import sys

    from pyspark import cloudpickle

    for name in {__name__, type(table).__module__, file_store.__module__}:
        module = sys.modules.get(name)
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows the table cannot take: a key part is null."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def write_key_value(df: DataFrame, table, keys: Sequence[str], capacity_per_sec: float,
                    fraction: float = 0.95, partitions: int | None = None,
                    order: Sequence[Column] | None = None,
                    columns: Sequence[str] | None = None,
                    rejects_path: str | None = None) -> int:
    """Put the rows of ``df`` into ``table`` keyed by ``keys``; returns items written.

    ``capacity_per_sec`` is the table's write capacity in items per second and
    ``fraction`` the share a load may use.  With ``order`` the row greatest in
    that order wins a repeated key; without it keys must already be unique.
    ``columns`` names the item's attributes (all columns by default), so
    columns used only for ordering stay out of the table.  Rows with a null
    key part are never written; with ``rejects_path`` they are appended
    there as JSON Lines.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    spark = df.sparkSession
    copy = None
    if rejects_path:
        # Both parts read a copy, so that what gives the rows is computed once.
        copy = scratch_path(spark, "to-load")
        df.write.parquet(copy)
        df = spark.read.schema(df.schema).parquet(copy)
        null_key_rows(df, keys).write.mode("append").json(rejects_path)
    good = df
    for k in keys:
        good = good.where(F.col(k).isNotNull())
    _ship_by_value(table)
    # As many partitions as tasks run together, so that the load uses its whole share.
    n = partitions or spark.sparkContext.defaultParallelism
    if order is not None:
        from lakeshape.operators.relational import latest_per_key

        good = latest_per_key(good, keys, list(order))
    keyed = good.repartition(n, *keys)
    rate = capacity_per_sec * fraction / n
    load_seq = time.time_ns()
    # Items are encoded as JSON inside the JVM, so the Python side only paces and sends text.
    items = keyed.select(F.to_json(F.struct(*(columns or good.columns))).alias("item"))

    def writer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        client = table.open_writer(load_seq, part)
        pacer = Pacer(rate)
        written = 0
        for pdf in batches:
            records = pdf["item"].tolist()
            for i in range(0, len(records), WRITE_BATCH):
                chunk = records[i:i + WRITE_BATCH]
                pacer.admit(len(chunk))
                client.put(chunk)
                written += len(chunk)
        client.close()
        yield pd.DataFrame({"partition": [part], "items": [written]})

    stats = items.mapInPandas(writer, "partition int, items long")
    total = stats.agg(F.sum("items")).first()[0]
    if copy:
        drop_scratch(spark, copy)
    return int(total or 0)
