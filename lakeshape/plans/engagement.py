"""Email engagement summaries.

For every (campaign, recipient) key the summary holds the latest and earliest
time, in epoch seconds, of each tracked event type (SENT, DELIVERED, OPEN,
CLICK) and the UTC day of the first send as ``yyyy MM dd``.  Keys compare
exactly (case and spaces matter) and a null part is a key value of its own.

Because every summary column is a max or a min, summaries of disjoint or
overlapping batches merge by max/min in any order, and merging a batch twice
changes nothing.  The daily merge, the backfill, the incremental fold and the
stream all rely on that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.paths import folder_date, in_day_folder, in_event_tree, previous_day
from lakeshape.functions.timeparse import (
    day_label, epoch_day, epoch_seconds_of_text, floor_epoch_seconds, parse_event_time,
)
from lakeshape.operators.relational import (
    derive_column, distinct_rows, filter_in_list, group_min_max, pivot_min_max, project_columns, union_all,
)
from lakeshape.schemas import (
    EARLIEST, LATEST, SENT_DAY, SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_TIME_COLUMNS, TRACKED_TYPES,
)
from lakeshape.session import lake_table, pin_utc, scratch_path
from lakeshape.sinks.files import read_json, write_json

EVENT_ROOT = "email_events"
DEFAULT_RUN_DATE = dt.date(2024, 3, 1)
MAX_COLUMNS = [LATEST.format(t) for t in TRACKED_TYPES]
MIN_COLUMNS = [EARLIEST.format(t) for t in TRACKED_TYPES]
PARTIAL_COLUMNS = SUMMARY_KEYS + SUMMARY_TIME_COLUMNS


def counted_events(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Event lines the summary counts: parsed, in the event tree, of a tracked type.

    The type test is exact (``sent`` and ``click `` are not counted) and is an
    ``IN`` predicate, so it reaches the file scan.
    """
    return events.where(
        F.col("_corrupt_record").isNull()
        & F.col("type").isin(TRACKED_TYPES)
        & in_event_tree(F.col("source_file"), root)
    )


def with_event_seconds(events: DataFrame, name: str = "created_timestamp") -> DataFrame:
    """Add ``created`` as whole epoch seconds (null when it is not a time)."""
    return events.withColumn(name, epoch_seconds_of_text("created"))


def summarize(counted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per key, max and min epoch seconds of each tracked type (10 columns, no day label).

    ``by`` names extra leading grouping columns (kept in front of the key),
    e.g. the arrival day, to summarize many batches in one pass.
    """
    timed = with_event_seconds(counted.select(*by, *SUMMARY_KEYS, "type", "created"))
    return pivot_min_max(timed, [*by, *SUMMARY_KEYS], "type", TRACKED_TYPES, "created_timestamp",
                         max_name=LATEST, min_name=EARLIEST).select(*by, *PARTIAL_COLUMNS)


def with_sent_day(summary: DataFrame) -> DataFrame:
    """Add (or recompute) the first-send day label from ``SENT_earliest_event_timestamp``."""
    return summary.select(*PARTIAL_COLUMNS, day_label(EARLIEST.format("SENT")).alias(SENT_DAY))


def merge_partials(parts: Iterable[DataFrame]) -> DataFrame:
    """Merge partial summaries (any of them may repeat keys) into one row per key.

    The input's own day labels are ignored; the label is recomputed from the
    merged first send.
    """
    stacked = union_all(*[p.select(*PARTIAL_COLUMNS) for p in parts])
    return with_sent_day(group_min_max(stacked, SUMMARY_KEYS, MAX_COLUMNS, MIN_COLUMNS))


def email_summary(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Full summary of an event table: 11 columns, one row per key."""
    return with_sent_day(summarize(counted_events(events, root)))


def day_events(events: DataFrame, day: dt.date, root: str = EVENT_ROOT) -> DataFrame:
    """Counted events whose file arrived in ``day``'s folder, whatever their own time."""
    return counted_events(events, root).where(in_day_folder(F.col("source_file"), root, day))


def late_events(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Counted events filed in a day folder later than the UTC day they happened.

    One row per (source_file, line_no); repeated copies of a line count once.
    """
    counted = counted_events(events, root).select(
        "source_file", "line_no", *SUMMARY_KEYS, "type",
        epoch_seconds_of_text("created").alias("created_seconds"),
        folder_date(F.col("source_file"), root).alias("folder_date"))
    late = counted.where(F.col("created_seconds").isNotNull()).withColumn(
        "days_late", F.datediff("folder_date", epoch_day("created_seconds")).cast("int"))
    return late.where(F.col("days_late") >= 1).dropDuplicates(["source_file", "line_no"])


# ---------------------------------------------------------------------------
# Lake-table queries, (spark, lake_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _events(spark: SparkSession, lake_dir: str) -> DataFrame:
    pin_utc(spark)
    return lake_table(spark, lake_dir, "email_events")


def email_summary_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Full rebuild of the engagement summary from every counted event."""
    return email_summary(_events(spark, lake_dir))


def pivot_min_max_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The pivot alone: 10 columns, no day label."""
    return summarize(counted_events(_events(spark, lake_dir)))


def email_day_summary_query(spark: SparkSession, lake_dir: str,
                            run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Summary (10 columns) of the day before ``run_date``."""
    return summarize(day_events(_events(spark, lake_dir), previous_day(run_date)))


def missing_sent_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summary rows of recipients with engagement events but no recorded send."""
    return email_summary_query(spark, lake_dir).where(F.col(EARLIEST.format("SENT")).isNull())


def late_events_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counted events that landed in a later day folder than the day they happened."""
    return late_events(_events(spark, lake_dir)).select(
        "source_file", "line_no", *SUMMARY_KEYS, "type", "created_seconds", "folder_date", "days_late")


def state_partials(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored summary's 10 partial columns (its own day labels dropped)."""
    pin_utc(spark)
    return lake_table(spark, lake_dir, "email_summary_state").select(*PARTIAL_COLUMNS)


def union_all_query(spark: SparkSession, lake_dir: str,
                    run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored summary rows and one day's summary rows, matched by name, duplicates kept."""
    return union_all(state_partials(spark, lake_dir),
                     email_day_summary_query(spark, lake_dir, run_date))


def group_min_max_query(spark: SparkSession, lake_dir: str,
                        run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored summary merged with one day's summary: max of latest, min of earliest columns."""
    stacked = union_all_query(spark, lake_dir, run_date)
    return group_min_max(stacked, SUMMARY_KEYS, MAX_COLUMNS, MIN_COLUMNS).select(*PARTIAL_COLUMNS)


def state_compact_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored summary collapsed to one row per key, day label recomputed."""
    return merge_partials([state_partials(spark, lake_dir)]).select(*SUMMARY_COLUMNS)


def event_rejects(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Event lines the summary drops or cannot fully use, with the first reason that applies.

    Reasons, in order: ``malformed`` (did not parse), ``bad_path`` (not a
    ``.jsonl`` file four folders below the root), ``untracked_type``,
    ``null_key`` (campaign or recipient missing), ``bad_created`` (no time).
    One row per (source_file, line_no): stored copies of a line count once.
    """
    reason = (
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("malformed"))
        .when(~in_event_tree(F.col("source_file"), root), F.lit("bad_path"))
        .when(~F.coalesce(F.col("type").isin(TRACKED_TYPES), F.lit(False)), F.lit("untracked_type"))
        .when(F.col("emailCampaignId").isNull() | F.col("recipient").isNull(), F.lit("null_key"))
        .when(epoch_seconds_of_text("created").isNull(), F.lit("bad_created"))
    )
    flagged = events.select("source_file", "line_no",
                            F.when(F.col("_corrupt_record").isNull(), F.col("event_id")).alias("event_id"),
                            reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["source_file", "line_no"])


def rejects_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine report of event lines; the report is also written to a quarantine folder."""

    bad = event_rejects(_events(spark, lake_dir))
    folder = scratch_path(spark, "email-quarantine")
    write_json(bad, folder, mode="overwrite")
    return read_json(spark, folder, bad.schema)


def filter_in_list_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event rows of the four tracked types (exact match)."""
    return filter_in_list(_events(spark, lake_dir), "type", TRACKED_TYPES)


def project_columns_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The event table cut to the four columns the summary uses."""
    return project_columns(_events(spark, lake_dir), ["emailCampaignId", "recipient", "type", "created"])


def derive_column_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event rows with ``created`` parsed into whole epoch seconds as a new column."""
    base = _events(spark, lake_dir).select("source_file", "line_no", *SUMMARY_KEYS, "type", "created")
    return derive_column(base, "created_timestamp", epoch_seconds_of_text("created"))


def cast_columns_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event ``created`` text as a timestamp with microseconds, null where it is not a time."""
    return _events(spark, lake_dir).select("source_file", "line_no", "created",
                                           parse_event_time("created").alias("created_ts"))


def to_epoch_seconds_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Parsed event timestamps as whole epoch seconds, rounded toward the earlier second."""
    cast = cast_columns_query(spark, lake_dir)
    return cast.select("source_file", "line_no", floor_epoch_seconds("created_ts").alias("created_seconds"))


def format_epoch_date_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored summary's first-send time as a ``yyyy MM dd`` UTC day label."""
    pin_utc(spark)
    state = lake_table(spark, lake_dir, "email_summary_state")
    sent = EARLIEST.format("SENT")
    return state.select(*SUMMARY_KEYS, sent, day_label(sent).alias("sent_day"))


def distinct_rows_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event rows with exact copies removed."""
    return distinct_rows(_events(spark, lake_dir))


def scan_jsonl_glob_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every line of ``.jsonl`` files exactly four folders below the event root, malformed kept."""
    events = _events(spark, lake_dir)
    return events.where(in_event_tree(F.col("source_file"), EVENT_ROOT))


def scan_jsonl_day_query(spark: SparkSession, lake_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                         allow_missing: bool = False) -> DataFrame:
    """Every line of the previous day's folder; a day with no files fails unless allowed."""
    day = previous_day(run_date)
    rows = _events(spark, lake_dir).where(in_day_folder(F.col("source_file"), EVENT_ROOT, day))
    if not allow_missing and rows.isEmpty():
        raise FileNotFoundError(f"no event files for {day.isoformat()}")
    return rows


def campaign_engagement(summary: DataFrame) -> DataFrame:
    """Per campaign (null a value of its own): recipients reached at each stage and when.

    ``recipients`` counts summary keys; ``sent``, ``delivered``, ``opened`` and
    ``clicked`` count recipients with at least one event of that type;
    ``open_rate`` and ``click_rate`` divide by ``sent`` (null when nothing was
    sent); ``first_sent_seconds`` and ``last_activity_seconds`` bound the
    campaign's activity.  A partial aggregate per campaign, so a campaign
    holding a large share of the recipients is reduced before the shuffle.
    """
    def reached(t):
        return F.count(F.col(EARLIEST.format(t))).alias(
            {"SENT": "sent", "DELIVERED": "delivered", "OPEN": "opened", "CLICK": "clicked"}[t])

    per_campaign = summary.groupBy("emailCampaignId").agg(
        F.count(F.lit(1)).alias("recipients"), *[reached(t) for t in TRACKED_TYPES],
        F.min(EARLIEST.format("SENT")).alias("first_sent_seconds"),
        F.greatest(*[F.max(LATEST.format(t)) for t in TRACKED_TYPES]).alias("last_activity_seconds"))
    sent = F.col("sent")
    return per_campaign.select(
        "emailCampaignId", "recipients", "sent", "delivered", "opened", "clicked",
        F.when(sent > 0, F.col("opened") / sent).alias("open_rate"),
        F.when(sent > 0, F.col("clicked") / sent).alias("click_rate"),
        "first_sent_seconds", "last_activity_seconds")


def campaign_engagement_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Campaign report built on the full engagement summary."""
    return campaign_engagement(email_summary_query(spark, lake_dir))


def normalized_recipient(recipient) -> F.Column:
    """A recipient address as one person: surrounding spaces removed, lower case."""
    col = F.col(recipient) if isinstance(recipient, str) else recipient
    return F.lower(F.trim(col))


def summary_by_person(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """The engagement summary with recipients normalized, so case and spacing variants merge."""
    counted = counted_events(events, root).withColumn("recipient", normalized_recipient("recipient"))
    return with_sent_day(summarize(counted))


def summary_by_person_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Engagement summary per campaign and normalized recipient address."""
    return summary_by_person(_events(spark, lake_dir))
