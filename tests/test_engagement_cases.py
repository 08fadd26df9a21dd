"""Hand-worked engagement cases on small rows built here (addresses are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshape.plans import engagement
from lakeshape.schemas import SUMMARY_COLUMNS

EVENT_COLS = ("event_id string, emailCampaignId bigint, recipient string, type string, created string, "
              "url string, location struct<country:string,state:string,city:string>, source_file string, "
              "line_no bigint, file_modified_at timestamp, _corrupt_record string")
T0 = dt.datetime(2024, 2, 1, 1, 0, tzinfo=dt.timezone.utc)


def events(spark, rows):
    full = []
    for i, r in enumerate(rows):
        camp, rcpt, typ, created = r[:4]
        path = r[4] if len(r) > 4 else "email_events/2024/02/01/00/a.jsonl"
        corrupt = r[5] if len(r) > 5 else None
        full.append((f"e{i}", camp, rcpt, typ, created, None, None, path, i + 1, T0, corrupt))
    return spark.createDataFrame(full, EVENT_COLS)


WORKED = [
    (1, "a@example.com", "SENT", "1706745600"),
    (1, "a@example.com", "OPEN", "1706745700"),
    (1, "a@example.com", "OPEN", "1706745900"),
    (1, "a@example.com", "OPEN", "1706745900"),
    (1, "a@example.com", "SENT", "1706745599"),
    (1, "b@example.com", "DELIVERED", "1706745650"),
    (2, "c@example.com", "BOUNCE", "1706745600"),
    (2, "c@example.com", "sent", "1706745600"),
]


def as_dicts(df):
    return {(r["emailCampaignId"], r["recipient"]): r.asDict() for r in df.collect()}


def test_worked_example(spark):
    got = as_dicts(engagement.email_summary(events(spark, WORKED)))
    assert set(got) == {(1, "a@example.com"), (1, "b@example.com")}
    a = got[(1, "a@example.com")]
    assert (a["SENT_latest_event_timestamp"], a["SENT_earliest_event_timestamp"]) == (1706745600, 1706745599)
    assert (a["OPEN_latest_event_timestamp"], a["OPEN_earliest_event_timestamp"]) == (1706745900, 1706745700)
    assert a["DELIVERED_latest_event_timestamp"] is None and a["CLICK_latest_event_timestamp"] is None
    assert a["earliest_sent_date"] == "2024 01 31"
    b = got[(1, "b@example.com")]
    assert b["DELIVERED_earliest_event_timestamp"] == 1706745650
    assert b["SENT_earliest_event_timestamp"] is None and b["earliest_sent_date"] is None


def test_odd_rows(spark):
    rows = [
        (None, "x@example.com", "SENT", "1706745600"),
        (3, None, "OPEN", "1706745600"),
        (3, "y@example.com", "OPEN", "N/A"),
        (3, " Y@example.com", "OPEN", "1706745600"),
        (4, "z@example.com", "SENT", "1706745600", "email_events/2024/02/01/z.jsonl"),
        (4, "z@example.com", "SENT", "1706745600", "email_events/2024/02/01/00/z.json"),
        (4, "z@example.com", "SENT", "1706745600", "email_events/2024/02/01/00/z.jsonl.tmp"),
        (None, None, None, None, "email_events/2024/02/01/00/a.jsonl", "{broken"),
    ]
    got = as_dicts(engagement.email_summary(events(spark, rows)))
    assert set(got) == {(None, "x@example.com"), (3, None), (3, "y@example.com"), (3, " Y@example.com")}
    assert got[(3, "y@example.com")]["OPEN_latest_event_timestamp"] is None
    rejects = {r["reason"] for r in engagement.event_rejects(events(spark, rows)).collect()}
    assert rejects == {"null_key", "bad_created", "bad_path", "malformed"}


def test_merge_law_any_split_any_order(spark, tmp_dir):
    rows = WORKED + [(1, "a@example.com", "CLICK", "2024-02-02T00:00:00Z"),
                     (5, "q@example.com", "SENT", "2024-01-30T10:00:00+01:00")]
    df = events(spark, rows)
    full = sorted(map(tuple, engagement.email_summary(df).collect()))
    for split in (2, 5, 9):
        a = engagement.summarize(engagement.counted_events(df.where(F.col("line_no") <= split)))
        b = engagement.summarize(engagement.counted_events(df.where(F.col("line_no") > split)))
        for parts in ([a, b], [b, a], [a, b, a]):
            merged = engagement.merge_partials(parts).select(*SUMMARY_COLUMNS)
            assert sorted(map(tuple, merged.collect())) == full
