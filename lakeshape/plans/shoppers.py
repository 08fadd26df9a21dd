"""Groups orders that the same shopper placed, guest checkouts included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.addresses import tidy_address
from lakeshape.operators.components import components, shared_value_links
from lakeshape.plans.orders import documents
from lakeshape.session import lake_table, pin_utc, staged

GUEST = 0  # customer id of orders placed without an account


def shopper_groups(docs: DataFrame) -> DataFrame:
    """One row per order id: the smallest order id of its shopper, and the shopper's orders and accounts.

    Orders belong together if any of their documents share a customer id (guests have
    none) or a billing address' email, in any case and with any spaces around it, directly or
    through other orders.  Every version of an order counts; orders without an id are left out.
    """
    account = F.when(F.col("customer_id") != GUEST, F.col("customer_id"))
    rows = staged(docs.where(F.col("id").isNotNull()).select(
        "id", account.alias("account"), tidy_address(F.col("billing_address.email")).alias("email")).distinct(), "shoppers")
    # The two kinds of values share a column; the leading letter keeps them apart.
    shared = F.array(F.concat(F.lit("a"), F.col("account").cast("string")), F.concat(F.lit("e"), F.col("email")))
    roots = components(shared_value_links(rows.withColumn("shared", shared), "id", "shared"))
    orders = staged(rows.select("id").distinct().join(roots, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("shopper_id")), "shopper-orders")
    accounts = (rows.where(F.col("account").isNotNull()).join(orders, "id").select("shopper_id", "account").distinct()
                .groupBy("shopper_id").agg(F.count("*").alias("accounts")))
    sizes = orders.groupBy("shopper_id").agg(F.count("*").alias("orders")).join(accounts, "shopper_id", "left")
    return orders.join(sizes, "shopper_id").select("id", "shopper_id", "orders", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def shopper_groups_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every order with its shopper, through shared customer ids and billing emails."""
    pin_utc(spark)
    return shopper_groups(documents(lake_table(spark, lake_dir, "order_docs")))
