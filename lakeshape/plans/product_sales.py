"""Product sales of current orders: units and value by day, and products bought together.

:class:`DailySales` keeps the daily table current as order versions arrive.  Beside
it, it stores what each order last added.  When a newer version comes, the order's
earlier part is subtracted and the new one added, so only the touched days and order
buckets are rewritten; older versions and repeated batches change nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.timeparse import parse_mail_time
from lakeshape.operators.relational import latest_per_key
from lakeshape.plans.orders import VERSION_ORDER, documents, order_bucket
from lakeshape.session import drop_scratch, lake_table, pin_utc, scratch_path, staged
from lakeshape.sinks.files import read_text_file, write_text_file
from lakeshape.sources.files import path_exists

SALES_KEYS = ["order_day", "product_id", "currency_code"]
_SUMS = ["orders", "units", "units_refunded", "value_inc_tax"]
# Sums are exact, so that what was added can be taken away again; the counts tell a sum of nulls from 0.
_STORED = T.StructType([
    T.StructField("order_day", T.DateType()), T.StructField("product_id", T.LongType()), T.StructField("currency_code", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in _SUMS[:3]], T.StructField("value_inc_tax", T.DecimalType(38, 9)),
    *[T.StructField(f"n_{c}", T.LongType()) for c in _SUMS[1:]]])
_ADDED = [f.name for f in _STORED if f.name not in SALES_KEYS]


def current_sales(docs: DataFrame) -> DataFrame:
    """Per order id its latest version's key, day and currency, and ``lines``: what it adds for each product.

    Deleted orders and orders without products have no lines; they are kept, since an
    older version must not count again.  Versions tied in replication order are settled
    by their content, so the order in which they arrive makes no difference.
    """
    narrow = docs.where(F.col("id").isNotNull()).select(
        "id", *VERSION_ORDER, "is_deleted", "date_created", "currency_code",
        F.transform("products", lambda p: F.struct(p.product_id.alias("product_id"), p.quantity.alias("units"),
                                                   p.quantity_refunded.alias("units_refunded"),
                                                   p.total_inc_tax.alias("value_inc_tax"))).alias("lines"))
    latest = latest_per_key(narrow, ["id"], [F.col(c) for c in narrow.columns[1:]])
    sold = F.when(F.coalesce("is_deleted", F.lit(False)), F.lit(None)).otherwise(
        F.filter("lines", lambda line: line.product_id.isNotNull()))
    return latest.select("id", F.struct(*latest.columns[1:]).alias("version"), F.to_date(parse_mail_time("date_created")).alias("order_day"),
                         "currency_code", F.coalesce(sold, F.array()).alias("lines"))


def _by_product(orders: DataFrame, sign: Column) -> DataFrame:
    """What orders add to the daily table, or take from it with a ``sign`` of -1."""
    lines = orders.select("id", "order_day", "currency_code", sign.alias("sign"), F.explode("lines").alias("line")).select(
        "id", "sign", "order_day", "currency_code", "line.*").withColumn(
        "value_inc_tax", F.col("value_inc_tax").try_cast("decimal(28,9)"))
    # An order counts once for a product, on however many lines it is.
    per_order = lines.groupBy("id", "sign", *SALES_KEYS).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in _SUMS[1:]], *[F.count(c).alias(f"n_{c}") for c in _SUMS[1:]])
    return per_order.withColumn("orders", F.lit(1)).groupBy(*SALES_KEYS).agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in _ADDED])


class DailySales:
    """The daily sales table stored under ``path``, with what each order last added to it.

    One writer at a time.  A merge first stages its results and notes them in the
    store; one that stopped halfway is completed by the next call.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        folder = f"{self.path}/{table}"
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())

    def merge(self, docs: DataFrame) -> None:
        """Take in a batch of order documents; which versions come in which batch makes no difference."""
        self.resume()
        batch = staged(current_sales(docs).withColumn("_bucket", order_bucket(F.col("id"), self.buckets)), "sales-batch")
        touched = [r[0] for r in batch.select("_bucket").distinct().collect()]
        known = self._read("orders", batch.schema).where(F.col("_bucket").isin(touched))
        # Of the stored and the new version the greater one stays; the stored one if they are equal.
        both = known.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        pair = both.groupBy("id").agg(*[F.max_by(F.when(F.col("_new") == new, F.struct(*batch.columns)),
                                                 F.when(F.col("_new") == new, 1)).alias(name) for new, name in ((0, "old"), (1, "new"))])
        newer = F.col("old").isNull() | F.coalesce(F.col("new.version") > F.col("old.version"), F.lit(False))
        pair = staged(pair.withColumn("newer", newer & F.col("new").isNotNull()), "sales-pairs")

        changed = pair.where("newer")
        delta = _by_product(changed.select("new.*"), F.lit(1)).unionByName(
            _by_product(changed.where("old IS NOT NULL").select("old.*"), F.lit(-1)))
        delta = staged(delta.select([F.col(f.name).cast(f.dataType) for f in _STORED]), "sales-delta")
        # One value for each day of business.
        days = [r[0] for r in delta.select("order_day").distinct().collect()]
        on_days = F.col("order_day").isin([d for d in days if d]) | (F.col("order_day").isNull() & F.lit(None in days))
        daily = self._read("daily", _STORED).where(on_days).unionByName(delta).groupBy(*SALES_KEYS).agg(
            *[F.sum(c).alias(c) for c in _ADDED])

        out = {"orders": scratch_path(self.spark, "sales-orders"), "daily": scratch_path(self.spark, "sales-daily")}
        pair.select(F.when(F.col("newer"), F.col("new")).otherwise(F.col("old")).alias("kept")).select("kept.*").write.parquet(out["orders"])
        daily.select([F.col(f.name).cast(f.dataType) for f in _STORED]).write.parquet(out["daily"])
        write_text_file(self.spark, f"{self.path}/_pending.json", json.dumps(out))
        self.resume()
        drop_scratch(self.spark, *out.values())

    def resume(self) -> None:
        """Complete a merge that stopped after it was staged."""
        note = f"{self.path}/_pending.json"
        pending = json.loads(read_text_file(self.spark, note)) if path_exists(self.spark, note) else {}
        for table, column in (("orders", "_bucket"), ("daily", "order_day")):
            if table in pending:
                (self.spark.read.parquet(pending[table]).hint("rebalance", column).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(f"{self.path}/{table}"))
        if pending:
            write_text_file(self.spark, note, "{}")

    def read(self) -> DataFrame:
        """Orders, units and value by day, product and currency; a sum of nulls only is null."""
        rows = self._read("daily", _STORED).where("orders > 0")
        return rows.select(*SALES_KEYS, "orders", *[F.when(F.col(f"n_{c}") > 0, F.col(c)).alias(c) for c in _SUMS[1:3]],
                           F.when(F.col("n_value_inc_tax") > 0, F.col("value_inc_tax").cast("double")).alias("value_inc_tax"))


def product_pairs(orders: DataFrame) -> DataFrame:
    """How many orders hold both of two products, and each of them; ``orders`` as :func:`current_sales` gives them.

    One row per pair of different products that occurs.  The pairs of an order are
    formed in place, without a join of its lines.
    """
    baskets = orders.select(F.array_sort(F.array_distinct(F.transform("lines", lambda line: line.product_id))).alias("products"))
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    later = F.transform("products", lambda a, at: F.transform(
        F.slice("products", at + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.product_a", "pair.product_b").agg(
        F.count("*").alias("orders_both"))
    return (pairs.join(held.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(held.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b"))


def product_orders_daily_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily product sales of current orders, loaded into a new store."""
    pin_utc(spark)
    sales = DailySales(spark, scratch_path(spark, "daily-sales"))
    sales.merge(documents(lake_table(spark, lake_dir, "order_docs")))
    return sales.read()


def product_pairs_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often two products are bought in one order."""
    pin_utc(spark)
    return product_pairs(staged(current_sales(documents(lake_table(spark, lake_dir, "order_docs"))), "current-sales"))
