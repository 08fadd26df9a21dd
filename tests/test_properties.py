"""Property tests: merge laws of the summary and row counts of the order tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshape.plans import engagement, orders
from lakeshape.schemas import SUMMARY_COLUMNS

EVENT_COLS = ("event_id string, emailCampaignId bigint, recipient string, type string, created string, "
              "url string, location struct<country:string,state:string,city:string>, source_file string, "
              "line_no bigint, file_modified_at timestamp, _corrupt_record string")
T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

# Made-up events: a few campaigns and recipients, tracked and untracked types, good and bad times.
EVENT = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from(["a@example.com", "A@example.com", None]),
    st.sampled_from(["SENT", "DELIVERED", "OPEN", "CLICK", "sent", "BOUNCE"]),
    st.one_of(st.integers(1706000000, 1707000000).map(str),
              st.integers(1706000000000, 1707000000000).map(str),
              st.sampled_from(["N/A", "", "2024-02-01T10:00:00+01:00", "2024-02-01 09:00:00.5"])),
)


def _frame(spark, rows):
    data = [(f"e{i}", c, r, t, x, None, None, "email_events/2024/02/01/00/a.jsonl", i, T0, None)
            for i, (c, r, t, x) in enumerate(rows)]
    return spark.createDataFrame(data, EVENT_COLS)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(EVENT, min_size=1, max_size=12), cut=st.integers(0, 12), twice=st.booleans())
def test_any_split_merges_to_the_full_summary(spark, rows, cut, twice):
    df = _frame(spark, rows)
    full = sorted(map(tuple, engagement.email_summary(df).collect()), key=str)
    first = engagement.summarize(engagement.counted_events(df.where(F.col("line_no") < cut)))
    second = engagement.summarize(engagement.counted_events(df.where(F.col("line_no") >= cut)))
    parts = [second, first] + ([first] if twice else [])
    merged = engagement.merge_partials(parts).select(*SUMMARY_COLUMNS)
    assert sorted(map(tuple, merged.collect()), key=str) == full


def test_child_rows_equal_array_lengths(spark, lake_mid):
    docs = orders.documents(spark.read.parquet(f"{lake_mid}/order_docs.parquet"))
    sizes = docs.select(
        F.sum(F.coalesce(F.size("shipping_addresses"), F.lit(0))).alias("ship"),
        F.sum(F.when(F.col("coupons").isNotNull(), F.size("coupons")).otherwise(0)).alias("coupons"),
        F.sum(F.when(F.col("products").isNotNull(), F.size("products")).otherwise(0)).alias("lines"),
        F.sum(F.aggregate(F.coalesce("products", F.array()), F.lit(0),
                          lambda acc, p: acc + F.coalesce(F.size(p["applied_discounts"]), F.lit(0))
                          .cast("int"))).alias("discounts"),
        F.count(F.lit(1)).alias("docs")).first()
    assert orders.shipping_addresses(docs).count() == max(sizes.ship, 0)
    assert orders.coupons(docs).count() == sizes.coupons
    assert orders.lines(docs).count() == sizes.lines
    assert orders.line_discounts(docs).count() == sizes.discounts
    assert orders.header(docs).count() == sizes.docs
