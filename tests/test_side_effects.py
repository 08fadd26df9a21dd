"""Side effects: partition overwrite, sample taps, key-value pacing and retries, the run ledger."""

import os
import time

import pytest
from pyspark.sql import functions as F

from lakeshape.plans import orders
from lakeshape.schemas import SUMMARY_SCHEMA
from lakeshape.sinks.files import read_json, sample_tap, write_json
from lakeshape.sinks.key_value import FileKeyValueTable, Pacer, write_key_value
from lakeshape.sources.ledger import RunLedger


def test_dynamic_overwrite_leaves_other_partitions_untouched(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    df = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (3, "c", None)], "k int, v string, day string")
    write_json(df, path, mode="overwrite", partition_by="day")
    untouched = os.path.join(path, "day=d2")
    before = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    time.sleep(0.05)
    new = spark.createDataFrame([(9, "z", "d1"), (8, "y", None)], "k int, v string, day string")
    write_json(new, path, mode="overwrite", partition_by="day", dynamic=True)
    after = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    assert before == after
    got = sorted(map(tuple, spark.read.schema("k int, v string, day string").json(path).collect()), key=str)
    assert got == sorted([(9, "z", "d1"), (2, "b", "d2"), (8, "y", None)], key=str)


def test_json_round_trip_keeps_all_null_columns(spark, tmp_dir):
    rows = [(None, "r", None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    write_json(df, os.path.join(tmp_dir, "s"), mode="append")
    write_json(df, os.path.join(tmp_dir, "s"), mode="append")
    back = read_json(spark, os.path.join(tmp_dir, "s"), SUMMARY_SCHEMA)
    assert back.columns == SUMMARY_SCHEMA.fieldNames() and back.count() == 2


def test_sample_tap_passes_everything_and_caps_the_side(spark, tmp_dir):
    df = spark.range(1000).withColumn("x", F.col("id") * 2)
    out = sample_tap(df, os.path.join(tmp_dir, "side"), topk=100, prob=1.0)
    assert out.count() == 1000
    side = spark.read.json(os.path.join(tmp_dir, "side"))
    assert side.count() == 100
    assert side.join(df, ["id", "x"], "left_anti").count() == 0
    small = sample_tap(spark.range(7), os.path.join(tmp_dir, "side2"), topk=100, prob=1.0)
    assert small.count() == 7 and spark.read.json(os.path.join(tmp_dir, "side2")).count() == 7


def test_bernoulli_sample_within_bounds(spark, lake_mid):
    n = orders.lines_query(spark, lake_mid).count()
    s1 = orders.bernoulli_sample_query(spark, lake_mid)
    k = s1.count()
    p = 0.1
    assert abs(k - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1
    assert s1.exceptAll(orders.lines_query(spark, lake_mid)).count() == 0
    assert sorted(map(str, s1.collect())) == sorted(map(str, orders.bernoulli_sample_query(spark, lake_mid).collect()))


def test_lines_sample_is_sub_multiset(spark, lake_mid):
    sample = orders.lines_sample_query(spark, lake_mid)
    full = orders.unnest_keep_parent_query(spark, lake_mid)
    assert sample.count() == min(100, full.count())
    assert sample.exceptAll(full).count() == 0


def test_pacer_holds_the_rate():
    pacer = Pacer(rate=200.0)
    t0 = time.monotonic()
    for _ in range(10):
        pacer.admit(10)
    assert time.monotonic() - t0 >= 0.45


def test_pacer_does_not_make_up_for_a_stall():
    pacer = Pacer(rate=200.0)
    pacer.admit(1)
    time.sleep(0.5)
    t0 = time.monotonic()
    pacer.admit(40)
    assert time.monotonic() - t0 >= 0.19


def test_key_value_write_rate_retry_and_null_keys(spark, tmp_dir):
    table = FileKeyValueTable(spark, os.path.join(tmp_dir, "kv"), ["k"])
    df = spark.createDataFrame([(i % 50, f"v{i}", i) for i in range(200)] + [(None, "x", 999)],
                               "k int, v string, seq int")
    t0 = time.monotonic()
    n = write_key_value(df, table, ["k"], capacity_per_sec=100.0, fraction=0.95, partitions=4,
                        order=[F.col("seq")], rejects_path=os.path.join(tmp_dir, "rejects"))
    assert [r.seq for r in spark.read.json(os.path.join(tmp_dir, "rejects")).collect()] == [999]
    elapsed = time.monotonic() - t0
    assert n == 50
    assert elapsed >= 50 / (100.0 * 0.95) * 0.9
    items = {r.k: r.v for r in table.read(spark, df.schema).collect()}
    assert len(items) == 50 and items[7] == "v157"
    write_key_value(df, table, ["k"], capacity_per_sec=1e6, order=[F.col("seq")])
    assert {r.k: r.v for r in table.read(spark, df.schema).collect()} == items


def test_items_of_a_batch_are_written_together(spark, tmp_dir):
    class Counted:
        def __init__(self, out):
            self.out, self.writes = out, 0

        def write(self, data):
            self.writes += 1
            self.out.write(data)

        def close(self):
            self.out.close()

    table = FileKeyValueTable(spark, os.path.join(tmp_dir, "kv-batch"), ["k"])
    writer = table.open_writer(5, 0)
    writer.out = counted = Counted(writer.out)
    writer.put(['{"k":1,"v":"é"}', "{}", '{"k":2}'])
    writer.close()
    assert counted.writes == 1
    with open(os.path.join(tmp_dir, "kv-batch", "items", "load-5-part-00000.jsonl"), encoding="utf-8") as f:
        assert f.read() == '{"k":1,"v":"é","_load_seq":5}\n{"_load_seq":5}\n{"k":2,"_load_seq":5}\n'


def test_ledger_reads_no_file_twice_and_retries_failed_runs(spark, tmp_dir):
    ledger = RunLedger(spark, os.path.join(tmp_dir, "ledger"))
    rows = spark.createDataFrame([("f1", 1), ("f2", 2), ("f3", 3)], "source_file string, x int")
    run = ledger.begin("job")
    ledger.record_files(run, "job", rows.where("x <= 2").select("source_file"))
    ledger.commit(run, "job")
    assert sorted(r.source_file for r in ledger.unseen(rows, "job").collect()) == ["f3"]
    failed = ledger.begin("job")
    ledger.record_files(failed, "job", rows.where("x = 3").select("source_file"))
    ledger.fail(failed, "job")
    assert sorted(r.source_file for r in ledger.unseen(rows, "job").collect()) == ["f3"]
    assert ledger.unseen(rows, "other").count() == 3
    assert ledger.begin("job") == failed + 1


@pytest.mark.parametrize("query", [orders.header_current_query, orders.lines_current_query])
def test_current_tables_pick_a_latest_version(spark, data_root, query):
    lake = os.path.join(data_root, "odd")
    docs = orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet")).where("id is not null")
    got = query(spark, lake)
    key = ["_sdc_sequence", "_sdc_batched_at", "_sdc_received_at"]
    best = docs.groupBy("id").agg(F.max(F.struct(*key)).alias("b")).select("id", "b.*")
    cols = (["id"] if query is orders.header_current_query else []) + key
    b = best.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = None
    for c in cols:
        term = got[c].eqNullSafe(b[f"b_{c}"])
        cond = term if cond is None else cond & term
    assert got.join(b, cond, "left_anti").count() == 0
    if query is orders.header_current_query:
        assert got.count() == docs.select("id").distinct().count()


def test_current_orders_upsert_never_goes_back(spark, tmp_dir):
    from lakeshape.schemas import ORDER_DOC_SCHEMA

    def docs(rows):
        base = {f: None for f in ORDER_DOC_SCHEMA.fieldNames()}
        data = [dict(base, id=i, _sdc_sequence=seq, status=st) for i, seq, st in rows]
        return spark.createDataFrame(data, ORDER_DOC_SCHEMA)

    store = os.path.join(tmp_dir, "current")
    orders.upsert_current(spark, docs([(1, 5, "new"), (2, 1, "a"), (1, 3, "old")]), store, buckets=4)
    orders.upsert_current(spark, docs([(1, 4, "older"), (3, 1, "c")]), store, buckets=4)
    got = orders.upsert_current(spark, docs([(2, 2, "b"), (2, 2, "b")]), store, buckets=4)
    assert sorted((r.id, r._sdc_sequence, r.status) for r in got.collect()) == [
        (1, 5, "new"), (2, 2, "b"), (3, 1, "c")]
    again = orders.upsert_current(spark, docs([(2, 2, "b")]), store, buckets=4)
    assert again.count() == 3
    # The store keeps the bucket count it was loaded with.
    other = orders.upsert_current(spark, docs([(1, 6, "newest"), (2, 3, "c"), (3, 2, "d")]), store, buckets=9)
    assert sorted((r.id, r.status) for r in other.collect()) == [(1, "newest"), (2, "c"), (3, "d")]

    started_empty = os.path.join(tmp_dir, "started-empty")
    assert orders.upsert_current(spark, docs([]), started_empty).count() == 0
    assert orders.upsert_current(spark, docs([(1, 1, "a")]), started_empty).count() == 1
    assert orders.upsert_current(spark, docs([]), started_empty).count() == 1

    foreign = os.path.join(tmp_dir, "foreign")
    docs([(1, 1, "a")]).select("id").write.parquet(foreign)
    with pytest.raises(ValueError, match="not a current-orders store"):
        orders.upsert_current(spark, docs([(1, 1, "a")]), foreign)


def test_ledger_resumes_a_stopped_run(spark, tmp_dir):
    ledger = RunLedger(spark, os.path.join(tmp_dir, "ledger"))
    rows = spark.createDataFrame([("f1", 1), ("f2", 2)], "source_file string, x int")
    run, batch = ledger.claim_new(rows, "job", os.path.join(tmp_dir, "b1"))
    assert batch.count() == 2
    more = spark.createDataFrame([("f1", 1), ("f2", 2), ("f3", 3)], "source_file string, x int")
    again, batch2 = ledger.claim_new(more, "job", os.path.join(tmp_dir, "b2"))
    assert again == run and batch2.count() == 2
    ledger.commit(run, "job")
    nxt, batch3 = ledger.claim_new(more, "job", os.path.join(tmp_dir, "b3"))
    assert nxt == run + 1 and [r.source_file for r in batch3.collect()] == ["f3"]


def test_job_settings_size_shuffles_from_input(spark, tmp_dir):
    from lakeshape import session

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    folder = os.path.join(tmp_dir, "input")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("x" * 1000)
    assert session.input_bytes(spark, folder) == 1000
    assert session.input_bytes(spark, os.path.join(tmp_dir, "missing")) == 0
    old = session.SHUFFLE_BYTES_PER_PARTITION
    session.SHUFFLE_BYTES_PER_PARTITION = 10
    try:
        session.configure_jobs(spark, [folder])
        assert spark.conf.get(key) == "100"
    finally:
        session.SHUFFLE_BYTES_PER_PARTITION = old
        spark.conf.unset(key)
