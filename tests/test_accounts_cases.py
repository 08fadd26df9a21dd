"""Account load cases on small export lines built here (accounts are made up for the test)."""

import datetime as dt

from lakeshape.plans import accounts
from lakeshape.sinks.key_value import FileKeyValueTable

T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
LINES = [
    ("x/a.csv", 1, "account_id,email,full_name,country_code,plan,balance,updated_at,notes", T1),
    ("x/a.csv", 2, '7,a@example.com,"Doe, Jo",US,free,1.00,2024-01-01T00:00:00Z,"two', T1),
    ("x/a.csv", 3, 'lines"', T1),
    ("x/a.csv", 4, "7,b@example.com,Jo Doe,US,Pro ,,2024-01-02T00:00:00Z,", T1),
    ("x/a.csv", 5, ",c@example.com,No Key,US,free,1,2024-01-01T00:00:00Z,", T1),
    ("x/a.csv", 6, "8,d@example.com,Short,US", T1),
    ("y/b.csv", 1, "7,e@example.com,Jo Doe,US,free,2.00,bad-time,", T2),
    ("y/b.csv", 2, "9,f@example.com,Nine,US,free,9,2024-01-05T00:00:00Z,", T2),
    ("y/b.csv", 3, "9,f@example.com,Nine,US,free,9,2024-01-05T00:00:00Z,", T2),
]
SCHEMA = "source_file string, line_no bigint, line string, file_modified_at timestamp"


def test_rejects_and_conflicts(spark):
    recs = accounts.records(spark.createDataFrame(LINES, SCHEMA))
    rej = {(r.source_file, r.line_no): r.reason for r in accounts.rejected(recs).collect()}
    assert rej == {("x/a.csv", 1): "header", ("x/a.csv", 5): "empty_key", ("x/a.csv", 6): "field_count"}
    conf = {r.account_id: (r.records, r.versions)
            for r in accounts.key_conflicts(accounts.valid_accounts(recs)).collect()}
    assert conf == {"7": (3, 3), "9": (2, 1)}


def test_load_newest_update_wins_and_rerun_is_stable(spark, tmp_dir):
    recs = accounts.records(spark.createDataFrame(LINES, SCHEMA))
    table = FileKeyValueTable(spark, f"{tmp_dir}/kv", ["account_id"])
    assert accounts.load(spark, accounts.valid_accounts(recs), table, capacity_per_sec=1e6) == 2
    items = {r.account_id: r.asDict() for r in table.read(spark, accounts.ACCOUNT_SCHEMA).collect()}
    assert items["7"]["email"] == "b@example.com" and items["7"]["plan"] == "Pro "
    assert items["7"]["balance"] is None
    accounts.load(spark, accounts.valid_accounts(recs), table, capacity_per_sec=1e6)
    again = {r.account_id: r.asDict() for r in table.read(spark, accounts.ACCOUNT_SCHEMA).collect()}
    assert again == items


def test_items_hold_only_account_fields(spark, tmp_dir):
    import json
    import os

    recs = accounts.records(spark.createDataFrame(LINES, SCHEMA))
    table = FileKeyValueTable(spark, f"{tmp_dir}/kv2", ["account_id"])
    accounts.load(spark, accounts.valid_accounts(recs), table, capacity_per_sec=1e6)
    folder = f"{tmp_dir}/kv2/items"
    keys = set()
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            for line in fh:
                keys |= set(json.loads(line))
    assert keys <= set(accounts.ACCOUNT_FIELDS) | {"_load_seq"}


def test_staged_records_keep_text_only_where_rejected(spark, tmp_dir, monkeypatch):
    staged = []
    monkeypatch.setattr(accounts, "drop_scratch", lambda spark, folder: staged.extend(spark.read.parquet(folder).collect()))
    recs = accounts.records(spark.createDataFrame(LINES, SCHEMA))
    table = FileKeyValueTable(spark, f"{tmp_dir}/kv3", ["account_id"])
    assert accounts.load_with_quarantine(spark, recs, table, f"{tmp_dir}/bad", capacity_per_sec=1e6) == 2
    texts = {(r.source_file, r.line_no): r.record for r in staged if r.record is not None}
    assert len(staged) == 8 and set(texts) == {("x/a.csv", 1), ("x/a.csv", 5), ("x/a.csv", 6)}
    quarantined = {(r.source_file, r.line_no): r.raw for r in spark.read.json(f"{tmp_dir}/bad").collect()}
    assert quarantined == texts and texts["x/a.csv", 6] == "8,d@example.com,Short,US"
