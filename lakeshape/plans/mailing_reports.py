"""Reports on mailings: how soon they are opened, which links work, which addresses fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.addresses import tidy_address
from lakeshape.functions.paths import in_event_tree
from lakeshape.functions.timeparse import epoch_seconds_of_text
from lakeshape.operators.sequences import along, arrange
from lakeshape.plans.engagement import EVENT_ROOT, counted_events, email_summary
from lakeshape.schemas import EARLIEST, LATEST
from lakeshape.session import lake_table, pin_utc, staged

QUANTILES = (25, 50, 75, 90)
PROBLEM_TYPES = ["BOUNCE", "DROPPED", "SPAMREPORT"]


def exact_quantiles(values: DataFrame, group: str, value: str, percents: tuple[int, ...], prefix: str) -> DataFrame:
    """Per group, the smallest value that at least so many percent of its values reach or stay below.

    Equal values are counted first; running totals over the distinct ones then find the
    ranks, spread over tasks where a group is large.
    """
    counted = values.groupBy(group, value).agg(F.count("*").alias("_n"))
    ranked = along(arrange(counted, [group], [value]), [group], sums={"_ahead": F.col("_n")})
    whole = counted.groupBy(group).agg(F.sum("_n").alias("_all")).withColumnRenamed(group, "_group")
    ranked = ranked.join(whole, F.col(group).eqNullSafe(F.col("_group")))
    reached = (F.col("_ahead") + F.col("_n")) * 100
    return ranked.groupBy(group).agg(*[
        F.min(F.when(reached >= F.col("_all") * p, F.col(value))).alias(f"{prefix}{p}") for p in percents])


def time_to_open(summary: DataFrame) -> DataFrame:
    """Per campaign, exact quantiles of the seconds from each recipient's first send to first open.

    ``summary`` has the columns of the engagement summary.  Opens that precede the first recorded
    send are counted apart and otherwise left out.
    """
    delay = F.col(EARLIEST.format("OPEN")) - F.col(EARLIEST.format("SENT"))
    delays = staged(summary.where(F.col("recipient").isNotNull()).select("emailCampaignId", delay.alias("delay"))
                    .where("emailCampaignId IS NOT NULL AND delay IS NOT NULL"), "open-delays")
    counts = delays.groupBy("emailCampaignId").agg(F.count_if(F.col("delay") >= 0).alias("recipients"),
                                                   F.count_if(F.col("delay") < 0).alias("opened_before_send"))
    return counts.join(exact_quantiles(delays.where("delay >= 0"), "emailCampaignId", "delay", QUANTILES, "seconds_p"),
                       "emailCampaignId", "left")


def linked_page(url: Column) -> Column:
    """A link's address up to its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"(?s)^[^?#]*", 0)


def link_clicks(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Clicks and clicking recipients per campaign and page, null a value of its own in both.

    An event delivered again counts once.  Both distinct counts come from one scan;
    rows are first reduced by their own values, so a page with most of the clicks is
    spread over tasks.
    """
    clicks = counted_events(events, root).where(F.col("type") == "CLICK")
    return clicks.groupBy("emailCampaignId", linked_page(F.col("url")).alias("page")).agg(
        F.count_distinct("event_id").alias("clicks"), F.count_distinct("recipient").alias("recipients"))


def delivery_problems(events: DataFrame, root: str = EVENT_ROOT) -> DataFrame:
    """Addresses with a bounced, dropped or reported message: the campaigns, and the latest time of each kind.

    A person's address variants merge.  A later delivery is shown but does not clear the address.
    """
    kinds = [*PROBLEM_TYPES, "DELIVERED"]
    rows = events.where(F.col("_corrupt_record").isNull() & F.col("type").isin(kinds) & F.col("recipient").isNotNull()
                        & in_event_tree(F.col("source_file"), root))
    # An address of spaces only is still an address here.
    rows = rows.select(F.coalesce(tidy_address(F.col("recipient")), F.lit("")).alias("address"), "type", "emailCampaignId",
                       epoch_seconds_of_text("created").alias("seconds"))
    problem = F.col("type").isin(PROBLEM_TYPES)
    found = rows.groupBy("address").agg(
        F.count_distinct(F.when(problem, F.col("emailCampaignId"))).alias("campaigns"), F.max(problem).alias("_problem"),
        *[F.max(F.when(F.col("type") == t, F.col("seconds"))).alias(LATEST.format(t)) for t in kinds])
    return found.where("_problem").drop("_problem")


def _events(spark: SparkSession, lake_dir: str) -> DataFrame:
    pin_utc(spark)
    return lake_table(spark, lake_dir, "email_events")


def time_to_open_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How soon each campaign's recipients opened their first message."""
    return time_to_open(email_summary(_events(spark, lake_dir)))


def link_clicks_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clicks and clicking recipients per campaign and linked page."""
    return link_clicks(_events(spark, lake_dir))


def delivery_problems_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Addresses that senders should stop mailing."""
    return delivery_problems(_events(spark, lake_dir))
