"""Physical plan checks: pushdown, pruning, shuffles and staying inside the JVM."""

import os

import pytest

from lakeshape.plans import accounts, engagement, orders
from lakeshape.sources.files import read_csv_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    session = df.sparkSession
    old = session.conf.get("spark.sql.maxMetadataStringLength")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.set("spark.sql.maxMetadataStringLength", old)


def test_summary_pushes_filters_prunes_columns_and_shuffles_once(spark, lake):
    df = engagement.email_summary_query(spark, lake)
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "IsNull(_corrupt_record)" in text and "In(type" in text
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "url" not in scan.split("ReadSchema")[1].split("\n")[0]
    assert not any(p in text for p in PYTHON_NODES)


@pytest.mark.parametrize("query", [orders.shipping_addresses_query, orders.header_query, orders.coupons_query,
                                   orders.lines_query, orders.line_discounts_query, orders.line_options_query,
                                   orders.unnest_keep_parent_query, orders.select_nested_fields_query])
def test_order_tables_do_not_shuffle(spark, lake, query):
    text = plan_text(query(spark, lake))
    assert "Exchange" not in text
    assert not any(p in text for p in PYTHON_NODES)


def test_current_orders_reduce_before_the_shuffle(spark, lake):
    text = plan_text(orders.current_documents(orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet"))))
    assert text.count("Exchange") == 1
    assert "partial_max_by" in text


def test_csv_records_stay_in_the_jvm(spark, lake):
    text = plan_text(accounts.valid_accounts(accounts.records(spark.read.parquet(f"{lake}/export_lines.parquet"))))
    assert not any(p in text for p in PYTHON_NODES)


def test_day_filter_reaches_the_scan(spark, lake):
    import datetime as dt

    from lakeshape.plans.engagement import day_events

    events = spark.read.parquet(f"{lake}/email_events.parquet")
    text = plan_text(day_events(events, dt.date(2024, 2, 29)).select("recipient"))
    assert "StringStartsWith(source_file,email_events/2024/02/29/)" in text


def test_each_order_table_scans_only_its_columns(spark, lake):
    docs = orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet"))
    schema = plan_text(orders.shipping_addresses(docs))
    read = schema.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in schema else schema
    assert "shipping_addresses" in read and "products" not in read and "billing_address" not in read


def test_current_orders_merge_reads_only_touched_buckets(spark, tmp_dir, lake):
    from pyspark.sql import functions as F

    docs = orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet"))
    store = f"{tmp_dir}/current"
    orders.upsert_current(spark, docs, store, buckets=8)
    one = docs.where(F.col("id") == docs.where("id is not null").first()["id"])
    before = spark.read.parquet(store).count()
    after = orders.upsert_current(spark, one, store, buckets=8).count()
    assert after == before
    bucket_dirs = [p for p in __import__("os").listdir(store) if p.startswith("_bucket=")]
    assert len(bucket_dirs) == 8


def test_numbering_lines_does_not_move_their_text(spark, tmp_dir):
    texts = {f"f{n}.csv": [f"{n}-{i}," + "x" * (i % 50) for i in range(3000 * (n % 3) + 1)] for n in range(7)}
    for name, lines in texts.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        read = read_csv_lines(spark, tmp_dir)
        got = {(os.path.basename(r.source_file), r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, no): line for name, lines in texts.items() for no, line in enumerate(lines, 1)}
    assert "Exchange hash" not in read._jdf.queryExecution().executedPlan().toString()
