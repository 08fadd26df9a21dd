"""Hourly event counts over event files written by the test (events are made up for the test)."""

import datetime as dt
import json
import os

from lakeshape import cli
from lakeshape.streaming.activity_stream import read_activity, store_changes


def _write(path, lines, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for line in lines:
            names = ("event_id", "emailCampaignId", "type", "created")
            fh.write((line if isinstance(line, str) else json.dumps(dict(zip(names, line, strict=True)))) + "\n")
    os.utime(path, (mtime, mtime))


def _counts(spark, store):
    return {(r.emailCampaignId, r.type, r.hour.strftime("%d %H:%M")): r.events for r in read_activity(spark, store).collect()}


def test_events_count_once_whatever_the_order_of_files(spark, tmp_dir):
    root, store, progress = (os.path.join(tmp_dir, name) for name in ("email_events", "store", "progress"))
    noon = int(dt.datetime(2024, 2, 1, 12, 59, 59, tzinfo=dt.timezone.utc).timestamp())

    def run():
        cli.main(["email-activity-stream", "--job-name", "t", "--input", root, "--store", store, "--checkpoint", progress], spark=spark)

    _write(f"{root}/2024/02/01/13/b.jsonl", [
        ("a", 1, " sent ", str(noon)), ("a", 1, "OPEN", str(noon)),  # the first line of a file counts
        ("b", None, None, str(noon)), ("c", 1, "SENT", "N/A"), (None, 1, "SENT", str(noon)), (None, 1, "SENT", str(noon)),
        "{broken"], noon + 100)
    _write(f"{root}/2024/02/01/14/c.jsonl", [("a", 2, "CLICK", str(noon)), ("d", 1, "SENT", str(noon + 1))], noon + 200)
    run()
    want = {(1, "SENT", "01 12:00"): 3, (None, None, "01 12:00"): 1, (1, "SENT", "01 13:00"): 1}
    assert _counts(spark, store) == want

    # A restart without new files changes nothing.
    run()
    assert _counts(spark, store) == want

    # Files that landed earlier but are found later: their lines replace those counted before.
    _write(f"{root}/2024/02/01/12/a.jsonl", [("a", 7, "OPEN", str(noon)), ("c", 7, "OPEN", str(noon)), ("b", 7, "OPEN", None)], noon)
    run()
    want = {(1, "SENT", "01 12:00"): 2, (7, "OPEN", "01 12:00"): 2, (1, "SENT", "01 13:00"): 1}
    assert _counts(spark, store) == want
    _write(f"{root}/2024/02/01/12/0.jsonl", [("b", 8, "OPEN", str(noon)), ("a", 8, "OPEN", "")], noon - 100)
    # A delivery after the counted one changes nothing, whatever it says.
    _write(f"{root}/2024/02/01/15/d.jsonl", [("d", 9, "OPEN", str(noon)), ("b", 9, "OPEN", str(noon))], noon + 900)
    run()
    want = {(1, "SENT", "01 12:00"): 2, (7, "OPEN", "01 12:00"): 1, (8, "OPEN", "01 12:00"): 1, (1, "SENT", "01 13:00"): 1}
    assert _counts(spark, store) == want


def test_a_batch_lists_only_its_own_folder(spark, tmp_dir):
    noon = dt.datetime(2024, 2, 1, 12)
    firsts = spark.createDataFrame([("a", 1, "SENT", noon, False)],
                                   "event_id string, emailCampaignId long, type string, hour timestamp, replaces boolean")
    store_changes(spark, tmp_dir, firsts, 0)
    # Made up for the test: a folder that does not fit the others, so that listing them all would fail.
    os.makedirs(f"{tmp_dir}/events/batch=0/other=1")
    with open(f"{tmp_dir}/events/batch=0/other=1/part-0.parquet", "wb") as out:
        out.write(b"not parquet")
    store_changes(spark, tmp_dir, firsts.limit(0), 1)
    store_changes(spark, tmp_dir, firsts.replace("a", "b"), 2)
    assert [r.events for r in read_activity(spark, tmp_dir).collect()] == [2]
