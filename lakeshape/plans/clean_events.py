"""The clean event table: each email event once, with a real time, a tidy type and a tidy address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.paths import in_event_tree
from lakeshape.functions.timeparse import epoch_seconds_of_text
from lakeshape.plans.engagement import EVENT_ROOT
from lakeshape.session import lake_table, pin_utc, scratch_path
from lakeshape.sinks.files import read_json, write_json

_LANDED = ["file_modified_at", "source_file", "line_no"]
CLEAN_COLUMNS = ["event_id", "emailCampaignId", "address", "type", "occurred_at", "url", "country", "state", "city",
                 "deliveries", "source_file", "line_no"]


def clean_events(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """One row per event, as it landed first; ``deliveries`` counts the lines that brought it.

    Lines with one event id are one event; a line without an id is an event of its own.
    An unreadable time is null and the event stays.
    """
    lines = events.where(F.col("_corrupt_record").isNull() & in_event_tree(F.col("source_file"), root))
    lines = lines.select(
        "event_id", "emailCampaignId", F.lower(F.trim("recipient")).alias("address"), F.upper(F.trim("type")).alias("type"),
        F.timestamp_seconds(epoch_seconds_of_text("created")).alias("occurred_at"), "url",
        "location.country", "location.state", "location.city", *_LANDED)
    own = F.when(F.col("event_id").isNull(), F.struct("source_file", "line_no"))
    # Stored copies of a line go first, so that lines can be counted.
    once = lines.withColumn("_own", own).groupBy("event_id", "_own", "source_file", "line_no").agg(
        F.min(F.struct("file_modified_at", *[c for c in lines.columns if c not in ("event_id", *_LANDED)])).alias("_line"))
    first = once.groupBy("event_id", "_own").agg(
        F.min(F.struct("_line.file_modified_at", "source_file", "line_no", "_line")).alias("_first"), F.count("*").alias("deliveries"))
    return first.select("event_id", "deliveries", "_first.source_file", "_first.line_no", "_first._line.*").select(*CLEAN_COLUMNS)


def write_clean_events(clean: DataFrame, path: str) -> None:
    """Write clean events as Parquet with a folder for each UTC day on which they happened, one of them for no day."""
    write_json(clean.withColumn("day", F.to_date("occurred_at")), path, mode="errorifexists", partition_by="day", fmt="parquet")


def clean_events_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The clean event table as written by day."""
    pin_utc(spark)
    clean = clean_events(lake_table(spark, lake_dir, "email_events"))
    path = scratch_path(spark, "clean-events")
    write_clean_events(clean, path)
    return read_json(spark, path, clean.schema, fmt="parquet")
