"""Hourly event counts per campaign and type, kept current while event files keep arriving.

An event may be delivered several times; it counts once, as its first landed
line says, even if that line is processed after another one.  The stream's state
holds the first landed line of every event.  An event new to the state adds to a
count; one whose first line is replaced moves from its old count to its new one.
Such changes are stored per batch of files, and the counts are their sums, so a
batch that runs again after a failure changes nothing.  No event is too late, so
the state keeps every event: it lies in RocksDB on the executors' disks, split by
event over the shuffle partitions with which the stream first starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.timeparse import epoch_seconds_of_text
from lakeshape.session import pin_utc
from lakeshape.sources.files import path_exists
from lakeshape.streaming.summary_stream import event_file_stream

ACTIVITY_KEYS = ["emailCampaignId", "type", "hour"]
_GROUP = "emailCampaignId long, type string, hour timestamp"
_COUNTED = f"event_id string, {_GROUP}, replaces boolean, batch long, attempt string"
_CHANGES = f"{_GROUP}, events long, batch long"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@F.pandas_udf(T.LongType())
def _place_in_task(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Numbers the rows of a task in reading order, which orders the lines of each file block."""
    start = 0
    for block in blocks:
        yield pd.Series(range(start, start + len(block)))
        start += len(block)


def first_lines(lines: DataFrame) -> DataFrame:
    """The first landed line of each event in a stream of event lines, with the batches that brought the event.

    Lines with one event id are one event; a line without an id is an event of its own.
    ``replaces`` tells that an event of an earlier batch has a new first line.  Batches are told
    apart by their start times, which Spark logs, so a batch that runs again has the same one.
    """
    seconds = epoch_seconds_of_text("created")
    place = F.struct("file_modified_at", "source_file", F.col("file_block_start").alias("block"),
                     _place_in_task("file_block_start").alias("line"))
    rows = lines.where("_corrupt_record IS NULL").select(
        "event_id", place.alias("place"), "emailCampaignId", F.upper(F.trim("type")).alias("type"),
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"), F.current_timestamp().alias("seen"))
    own = F.when(F.col("event_id").isNull(), F.struct("place.source_file", "place.block", "place.line"))
    events = rows.groupBy("event_id", own.alias("own")).agg(
        F.min(F.struct("place", *ACTIVITY_KEYS, "seen")).alias("line"), F.min("seen").alias("since"), F.max("seen").alias("until"))
    known = F.col("since") < F.col("until")
    return events.where(~known | (F.col("line.seen") == F.col("until"))).select(
        "event_id", *[f"line.{c}" for c in ACTIVITY_KEYS], known.alias("replaces"))


def store_changes(spark: SparkSession, store_path: str, firsts: DataFrame, batch_id: int) -> None:
    """Store the first lines of one batch and what they change in the counts.

    Every try of a batch stores the same changes, and :func:`read_activity` takes each once.
    """
    log, attempt = f"{store_path.rstrip('/')}/events", uuid.uuid4().hex
    stamped = firsts.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
    stamped.write.mode("append").partitionBy("batch", "attempt").parquet(log)
    # Only this batch's folder is listed; there is none if the batch brought no event.
    own = f"{log}/batch={batch_id}/attempt={attempt}"
    new = (spark.read.schema(_COUNTED).option("basePath", log).parquet(own) if path_exists(spark, own)
           else spark.createDataFrame([], _COUNTED))
    changes = new.select(*ACTIVITY_KEYS, F.lit(1).alias("change"))
    replacing = new.where("replaces").select("event_id")
    # Files mostly arrive in the order in which they are read, so earlier batches are seldom needed.
    if not replacing.isEmpty():
        stored = spark.read.schema(_COUNTED).parquet(log)
        replaced = (stored.where(F.col("batch") < batch_id).join(replacing, "event_id", "left_semi")
                    .groupBy("event_id").agg(F.max_by(F.struct(*ACTIVITY_KEYS), "batch").alias("last")))
        changes = changes.unionByName(replaced.select("last.*", F.lit(-1).alias("change")))
    (changes.where("hour IS NOT NULL").groupBy(*ACTIVITY_KEYS).agg(F.sum("change").alias("events")).where("events <> 0")
     .withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("append").partitionBy("batch").parquet(f"{store_path.rstrip('/')}/changes"))


def read_activity(spark: SparkSession, store_path: str) -> DataFrame:
    """Events per campaign, type and UTC hour; events without a readable time are left out."""
    changes = spark.read.schema(_CHANGES).parquet(f"{store_path.rstrip('/')}/changes")
    once = changes.groupBy("batch", *ACTIVITY_KEYS).agg(F.max("events").alias("events"))
    return once.groupBy(*ACTIVITY_KEYS).agg(F.sum("events").alias("events")).where("events > 0")


def run_activity_stream(spark: SparkSession, root: str, store_path: str, checkpoint: str,
                        max_files_per_trigger: int = 1000, available_now: bool = True):
    """Run the stream over the event tree at ``root``; with ``available_now`` it stops once every file is counted.

    A restart with the same ``checkpoint`` goes on after the last finished batch of files.
    Returns the streaming query (already finished when ``available_now``).
    """
    pin_utc(spark)
    if spark.conf.get(_STATE_STORE, None) in (None, _IN_MEMORY):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    firsts = first_lines(event_file_stream(spark, root, max_files_per_trigger))
    writer = (firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store_changes(batch.sparkSession, store_path, batch, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
