"""Nested operators on small documents built here."""

from pyspark.sql import functions as F

from lakeshape.operators import nested
from lakeshape.operators.relational import pick, table_transform

SCHEMA = ("id bigint, total_tax double, "
          "products array<struct<id:bigint, sku:string, total_tax:double, "
          "applied_discounts:array<struct<amount:double, code:string, name:string>>>>, "
          "billing struct<city:string, zip:string>")
DOCS = [
    (1, 1.0, [(10, "A", 0.5, [(1.0, "X", "n1"), None]), None, (11, "B", 0.1, [])], ("Oslo", "01")),
    (2, 2.0, [], None),
    (3, 3.0, None, ("Rome", "02")),
]


def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def test_explode_and_expand(spark):
    d = docs(spark)
    exploded = nested.explode_array(d, "products", ["id"], as_name="p")
    assert exploded.count() == 3
    assert [r.p for r in exploded.collect()].count(None) == 1
    flat = nested.unnest(d, "products", ["id"], ["sku", "total_tax"])
    assert flat.columns == ["id", "sku", "total_tax"]
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(
        [(1, "A", 0.5), (1, None, None), (1, "B", 0.1)], key=str)


def test_flatten_struct_keeps_null(spark):
    flat = nested.flatten_struct(docs(spark), "billing", ["id"])
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(
        [(1, "Oslo", "01"), (2, None, None), (3, "Rome", "02")], key=str)


def test_unnest_keep_parent_prefixes_collisions(spark):
    out = nested.unnest_keep_parent(docs(spark), "products", element="pr_struct", prefix="products")
    assert out.columns == ["id", "total_tax", "products", "billing", "pr_struct", "products_id", "sku",
                           "products_total_tax", "applied_discounts"]
    assert out.count() == 3


def test_select_nested_fields_keeps_nulls(spark):
    out = nested.select_nested_fields(docs(spark), ["id", "products.sku", "products.applied_discounts.code",
                                                    "products.missing", "nope"])
    rows = {r.id: r.products for r in out.collect()}
    p = rows[1]
    assert p[0].sku == "A" and p[0].applied_discounts[0].asDict() == {"code": "X"}
    assert p[0].applied_discounts[1] is None and p[1] is None and p[2].applied_discounts == []
    assert rows[2] == [] and rows[3] is None
    assert out.schema["products"].dataType.elementType.fieldNames() == ["sku", "applied_discounts"]


def test_project_array_field(spark):
    out = nested.project_array_field(docs(spark), "products", ["id", "sku"])
    got = {tuple(r.id or []) if r.id is not None else None for r in out.collect()}
    assert (10, None, 11) in got and () in got and None in got


def test_select_fields_skips_absent(spark):
    assert nested.select_fields(docs(spark), ["total_tax", "nope", "id"]).columns == ["total_tax", "id"]


def test_table_transform_chains(spark):
    first = table_transform({"docs": docs(spark)},
                            lambda t: {"lines": nested.unnest(t["docs"], "products", ["id"], ["sku"])})
    second = table_transform(first, lambda t: {"skus": t["lines"].select("sku").distinct()})
    assert sorted(r.sku for r in pick(second).collect() if r.sku) == ["A", "B"]
    assert pick(second, "skus").where(F.col("sku").isNull()).count() == 1


def test_table_transform_query_against_brute_force(spark, lake):
    from lakeshape.plans import orders
    from lakeshape.schemas import LINE_FIELDS, LINEAGE

    got = sorted(map(str, (tuple(r) for r in orders.table_transform_query(spark, lake).collect())))
    want = []
    for doc in spark.read.parquet(f"{lake}/order_docs.parquet").collect():
        if doc["_corrupt_record"] is not None or doc["products"] is None:
            continue
        for p in doc["products"]:
            if p is not None and p["applied_discounts"]:
                want.append(tuple([doc[c] for c in LINEAGE] + [p[f] for f in LINE_FIELDS]))
    assert got == sorted(map(str, want))
