"""What is known of a person by email address: the mailing behind an order, and all dealings in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.addresses import tidy_address
from lakeshape.functions.timeparse import epoch_seconds_of_text, parse_mail_time
from lakeshape.operators.relational import latest_per_key
from lakeshape.operators.sequences import along, arrange
from lakeshape.plans.accounts import records, valid_accounts, winner_order
from lakeshape.plans.engagement import EVENT_ROOT, counted_events, email_summary
from lakeshape.plans.orders import VERSION_ORDER, documents
from lakeshape.schemas import LATEST
from lakeshape.session import lake_table, pin_utc


def placed_orders(docs: DataFrame) -> DataFrame:
    """Each order's latest version unless it is deleted: its id, time, currency, total and its buyer's address.

    Versions tied in replication order are settled by their content.
    """
    narrow = docs.where(F.col("id").isNotNull()).select(
        "id", *VERSION_ORDER, "is_deleted", "date_created", "currency_code", "total_inc_tax", "billing_address.email")
    latest = latest_per_key(narrow, ["id"], [F.col(c) for c in narrow.columns[1:]])
    return latest.where(~F.coalesce("is_deleted", F.lit(False))).select(
        "id", parse_mail_time("date_created").alias("ordered_at"), "currency_code", "total_inc_tax", tidy_address(F.col("email")).alias("address"))


def order_attribution(orders: DataFrame, events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Every order with the campaign whose email its buyer last clicked at or before ordering, if there is one.

    Clicks and orders of an address form one sequence in time; an order takes the latest
    click ahead of it, of equal times the greatest campaign.  No order meets each click of
    its address, so an address with very many of both costs no more than others.
    """
    clicks = counted_events(events, root).where((F.col("type") == "CLICK") & F.col("emailCampaignId").isNotNull()).select(
        tidy_address(F.col("recipient")).alias("address"), F.timestamp_seconds(epoch_seconds_of_text("created")).alias("at"),
        "emailCampaignId").where("address IS NOT NULL AND at IS NOT NULL")
    steps = clicks.withColumns({"ordered": F.lit(False), "click": F.struct("at", "emailCampaignId")}).drop("emailCampaignId").unionByName(
        orders.withColumnRenamed("ordered_at", "at").withColumn("ordered", F.lit(True)), allowMissingColumns=True)
    # At equal times the click comes first.
    credited = along(arrange(steps, ["address"], ["at", "ordered"]), ["address"], highest={"last": F.col("click")})
    return credited.where("ordered").select("id", F.col("at").alias("ordered_at"), "currency_code", "total_inc_tax",
                                            "last.emailCampaignId", F.col("last.at").alias("clicked_at"))


def contact_directory(accounts: DataFrame, summary: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per address found among accounts, mail recipients or buyers, with the dealings of each kind."""
    engaged = F.timestamp_seconds(F.greatest(LATEST.format("OPEN"), LATEST.format("CLICK")))
    parts = [
        accounts.select(tidy_address(F.col("email")).alias("address"), F.lit(1).alias("account")),
        summary.select(tidy_address(F.col("recipient")).alias("address"), "emailCampaignId", engaged.alias("engaged_at")),
        orders.select("address", F.lit(1).alias("order"), "ordered_at"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count("account").alias("accounts"), F.count_distinct("emailCampaignId").alias("campaigns"), F.count("order").alias("orders"),
        F.max("engaged_at").alias("last_engaged_at"), F.max("ordered_at").alias("last_ordered_at"))


def order_attribution_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Orders with the mailing that brought them."""
    pin_utc(spark)
    return order_attribution(placed_orders(documents(lake_table(spark, lake_dir, "order_docs"))), lake_table(spark, lake_dir, "email_events"))


def contact_directory_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All dealings with each contact."""
    pin_utc(spark)
    loaded = latest_per_key(valid_accounts(records(lake_table(spark, lake_dir, "export_lines"))), ["account_id"], winner_order())
    return contact_directory(loaded, email_summary(lake_table(spark, lake_dir, "email_events")),
                             placed_orders(documents(lake_table(spark, lake_dir, "order_docs"))))
