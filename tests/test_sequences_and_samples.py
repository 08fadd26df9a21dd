"""Ordered groups that span tasks, uniform samples, shared-value links and field profiles, on rows built here."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshape.operators.components import components, shared_value_links
from lakeshape.operators.profile import field_profile
from lakeshape.operators.sampling import uniform_sample
from lakeshape.operators.sequences import along, arrange
from lakeshape.plans import orders
from lakeshape.plans.mailing_reports import exact_quantiles
from lakeshape.plans.product_sales import DailySales
from lakeshape.plans.shoppers import shopper_groups
from tests import plain


def test_running_values_of_a_group_that_fills_most_parts(spark):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.7 else rng.choice([None, "a", "b", "c"]), rng.choice([None, *range(400)]), rng.randint(0, 9), no)
            for no in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, n int, no int").repartition(5)
    arranged = arrange(df, ["g"], ["x", "no"])
    assert arranged.where("g = 'hot'").select("_part").distinct().count() > 3
    for kept in (arranged, arranged.where("n > 7")):
        got = along(kept, ["g"], sums={"ahead": F.col("n")}, previous={"before": F.struct("x")}, following={"after": F.struct("no")},
                    highest={"top": F.col("n")})
        assert got.columns == [*kept.columns, "ahead", "before", "after", "top"]
        groups = {}
        for r in sorted(got.collect(), key=lambda r: plain.low(r.g, r.x, r.no)):
            groups.setdefault(r.g, []).append(r)
        assert sum(map(len, groups.values())) == kept.count()
        for own in groups.values():
            total = 0
            for at, r in enumerate(own):
                assert r.ahead == total and r.top == max((o.n for o in own[:at]), default=None)
                assert (r.before.x if at else r.before) == (own[at - 1].x if at else None)
                assert (r.after.no if at < len(own) - 1 else r.after) == (own[at + 1].no if at < len(own) - 1 else None)
                total += r.n
    assert along(arranged.limit(0), ["g"], sums={"ahead": F.lit(1)}).count() == 0


def test_exact_quantiles_of_ties_and_single_values(spark):
    rows = [(1, v) for v in [5] * 90 + list(range(10, 20))] + [(2, 7)] + [(3, 1), (3, 2), (3, 3), (3, 4)]
    got = exact_quantiles(spark.createDataFrame(rows, "c long, v long"), "c", "v", (25, 50, 90, 91), "p").orderBy("c").collect()
    assert [tuple(r) for r in got] == [(1, 5, 5, 5, 10), (2, 7, 7, 7, 7), (3, 1, 2, 4, 4)]


def test_every_row_has_the_same_chance(spark):
    # Row 0 is there forty times, so it should be drawn forty times as often as each other one.
    rows = spark.range(100).selectExpr("nullif(id % 4, 3) AS g", "id").unionAll(spark.range(39).selectExpr("0L", "0L"))
    drawn, seeds = Counter(), 60
    for seed in range(seeds):
        sample = uniform_sample(rows, 10, seed, groups=["g"], counted_as="of").collect()
        assert Counter(r.g for r in sample) == {0: 10, 1: 10, 2: 10, None: 10}
        assert {(r.g, r.of) for r in sample} == {(0, 64), (1, 25), (2, 25), (None, 25)}
        drawn.update((r.g, r.id) for r in sample)
    for (g, row), n in drawn.items():
        p = 10 / 64 if g == 0 else 10 / 25
        copies = 40 if row == 0 else 1
        assert abs(n - seeds * p * copies) <= 5 * (seeds * copies * p * (1 - p)) ** 0.5 + 1


def test_sample_does_not_depend_on_order_or_layout(spark):
    rows = spark.range(500).selectExpr("id % 50 AS a", "IF(id % 3 = 0, NULL, 'x') AS b", "IF(id % 3 = 0, 'x', NULL) AS c", "array(id % 2, NULL) AS d")
    samples = [sorted(map(str, uniform_sample(rows.orderBy(F.rand(n)).repartition(n), 40, 3).collect())) for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert uniform_sample(rows, 1000, 3).exceptAll(rows).count() == 0 and uniform_sample(rows, 1000, 3).count() == 500
    assert 30 < uniform_sample(rows, 1000, 3, fraction=0.1).count() < 80
    assert uniform_sample(rows.limit(0), 5, 1).count() == 0


def test_status_sample_takes_every_line_of_rare_statuses(spark, lake):
    docs = orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet"))
    sample = orders.status_sample(docs, topk=5, seed=2).collect()
    lines = {r.status: r.n for r in docs.select("status", F.explode("products")).groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert Counter(r.status for r in sample) == {status: min(5, n) for status, n in lines.items()}
    assert all(r.candidates == lines[r.status] for r in sample)


def test_a_popular_value_gives_no_pairs(spark):
    rows = spark.range(1000).selectExpr("id", "array('popular', IF(id % 2 = 0, concat('own', id), NULL)) AS shared")
    links = shared_value_links(rows, "id", "shared")
    assert links.count() == 999
    assert components(links).select("root").distinct().count() == 1


def test_shoppers_are_followed_through_other_orders(spark):
    # Addresses are made up for the test.
    rows = [(1, 0, " Ana@x.example"), (2, 9, "ana@x.example "), (3, 9, None), (4, 0, ""), (5, 0, "  "), (6, None, None),
            (3, 8, "bo@x.example"), (7, 8, "other@x.example"), (7, 8, "other@x.example"), (None, 8, "ana@x.example")]
    docs = spark.createDataFrame([(i, c, (e,)) for i, c, e in rows], "id long, customer_id long, billing_address struct<email:string>")
    got = sorted(tuple(r) for r in shopper_groups(docs).collect())
    assert got == [(1, 1, 4, 2), (2, 1, 4, 2), (3, 1, 4, 2), (4, 4, 1, 0), (5, 5, 1, 0), (6, 6, 1, 0), (7, 1, 4, 2)]
    assert shopper_groups(docs.limit(0)).count() == 0


def test_daily_sales_are_the_same_in_any_order_of_batches(spark, data_root, tmp_dir):
    docs = orders.documents(spark.read.parquet(f"{data_root}/odd/order_docs.parquet"))
    whole = DailySales(spark, f"{tmp_dir}/whole", buckets=4)
    whole.merge(docs)
    parts = DailySales(spark, f"{tmp_dir}/parts", buckets=4)
    turn = F.pmod(F.xxhash64("_sdc_sequence", "date_modified"), F.lit(3))
    for no in (2, 0, 1, 0):  # one batch comes twice
        parts.merge(docs.where(turn == no))
    assert sorted(map(str, parts.read().collect())) == sorted(map(str, whole.read().collect()))


def test_an_interrupted_sales_merge_is_completed(spark, lake, tmp_dir, monkeypatch):
    docs = orders.documents(spark.read.parquet(f"{lake}/order_docs.parquet"))
    sales = DailySales(spark, f"{tmp_dir}/sales", buckets=2)
    sales.merge(docs.where("id % 2 = 0"))
    resume, calls = DailySales.resume, []

    def stop_at_the_second_call(self):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        resume(self)

    monkeypatch.setattr(DailySales, "resume", stop_at_the_second_call)
    with pytest.raises(KeyboardInterrupt):
        sales.merge(docs.where("id % 2 = 1"))
    monkeypatch.undo()
    DailySales(spark, f"{tmp_dir}/sales", buckets=2).resume()
    whole = DailySales(spark, f"{tmp_dir}/whole", buckets=2)
    whole.merge(docs)
    assert sorted(map(str, sales.read().collect())) == sorted(map(str, whole.read().collect()))


def test_profile_finds_undeclared_fields_in_files(spark, tmp_dir):
    docs = [{"id": 1, "products": [{"sku": "a"}, None, {"sku": 5}], "new": {"deep": [[1.5, None], []]}}, {"id": "x", "new": None}, {}]
    rows = [(json.dumps(d), f"f{i}") for i, d in enumerate(docs)] + [("{broken", "f0"), (None, "f0"), ("[1, true]", None)]
    got = {(r.path, r.type): tuple(r)[2:] for r in field_profile(spark.createDataFrame(rows, "document string, file string")).collect()}
    assert got == {
        ("id", "number"): (1, 1, "f0"), ("id", "string"): (1, 1, "f1"), ("products", "array"): (1, 1, "f0"),
        ("products[]", "object"): (1, 2, "f0"), ("products[].sku", "string"): (1, 1, "f0"), ("products[].sku", "number"): (1, 1, "f0"),
        ("new", "object"): (1, 1, "f0"), ("new.deep", "array"): (1, 1, "f0"), ("new.deep[]", "array"): (1, 2, "f0"),
        ("new.deep[][]", "number"): (1, 1, "f0"), ("[]", "number"): (1, 1, None), ("[]", "boolean"): (1, 1, None)}
    spark.createDataFrame(rows[:3], "value string, file string").select("value").coalesce(1).write.text(f"{tmp_dir}/orders/2024")
    missing = orders.run_field_profile(spark, "profile", f"{tmp_dir}/orders", f"{tmp_dir}/profile")
    assert {r.path for r in missing.collect()} == {"new", "new.deep", "new.deep[]", "new.deep[][]"}


def test_not_a_number_is_a_number(spark):
    docs = spark.createDataFrame([(float("nan"), [(float("inf"), "NaN"), (None, None), None], "f", dt.datetime(2024, 1, 1), None)],
                                 "a double, b array<struct<c:double, d:string>>, source_file string, file_modified_at timestamp, _corrupt_record string")
    got = {(r.path, r.type, r.occurrences) for r in orders.documents_profile(docs).collect()}
    assert got == {("a", "number", 1), ("b", "array", 1), ("b[]", "object", 2), ("b[].c", "number", 1), ("b[].d", "string", 1)}
