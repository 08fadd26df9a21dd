"""Declared schemas and field allow-lists.

Every reader in the library uses these declared schemas: JSON schema
inference costs an extra pass over the input and is lossy (all-null columns
vanish, always-empty arrays turn into arrays of strings, mixed fields become
strings), so no job infers.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import types as T

# The four lineage columns that the order replication stream adds to every
# document and that every flattened order table carries.
LINEAGE = ["_sdc_batched_at", "_sdc_table_version", "_sdc_received_at", "_sdc_sequence"]

# Top-level scalar fields of an order document, in the source's order.
ORDER_FIELDS = [
    "external_merchant_id", "geoip_country", "date_shipped", "base_wrapping_cost",
    "shipping_cost_ex_tax", "total_inc_tax", "wrapping_cost_ex_tax", "currency_id", "items_total",
    "channel_id", "ebay_order_id", "shipping_cost_tax", "currency_code", "is_email_opt_in",
    "handling_cost_tax", "shipping_cost_inc_tax", "gift_certificate_amount",
    "payment_provider_id", "payment_method", "wrapping_cost_tax_class_id",
    "handling_cost_tax_class_id", "base_shipping_cost", "external_id", "wrapping_cost_inc_tax",
    "tax_provider_id", "id", "date_modified", "discount_amount", "coupon_discount",
    "refunded_amount", "total_ex_tax", "subtotal_inc_tax", "staff_notes", "status", "cart_id",
    "wrapping_cost_tax", "shipping_cost_tax_class_id", "status_id", "default_currency_id",
    "geoip_country_iso2", "customer_id", "base_handling_cost", "handling_cost_inc_tax",
    "store_credit_amount", "custom_status", "customer_message", "handling_cost_ex_tax",
    "currency_exchange_rate", "is_deleted", "order_is_digital", "ip_address",
    "default_currency_code", "shipping_address_count", "subtotal_tax", "payment_status",
    "items_shipped", "external_source", "date_created", "total_tax", "order_source",
    "subtotal_ex_tax",
]

# Billing address fields kept in the order header.
BILLING_FIELDS = [
    "street_1", "country", "country_iso2", "city", "company", "email", "last_name", "street_2",
    "first_name", "phone", "state", "zip",
]

# Shipping address fields kept in the shipping address table.
SHIPPING_FIELDS = [
    "cost_ex_tax", "street_1", "items_total", "country", "country_iso2", "city", "company",
    "handling_cost_tax", "shipping_method", "handling_cost_tax_class_id", "id", "email",
    "cost_inc_tax", "order_id", "last_name", "street_2", "base_handling_cost",
    "handling_cost_inc_tax", "first_name", "phone", "state", "shipping_zone_id",
    "handling_cost_ex_tax", "cost_tax", "shipping_zone_name", "items_shipped", "zip",
    "cost_tax_class_id", "base_cost",
]

# Product line fields kept in the order lines table.
LINE_FIELDS = [
    "product_id", "cost_price_inc_tax", "base_wrapping_cost", "total_inc_tax",
    "wrapping_cost_ex_tax", "width", "sku", "quantity_shipped", "event_date", "return_id",
    "base_total", "price_ex_tax", "height", "option_set_id", "is_bundled_product", "external_id",
    "wrapping_cost_inc_tax", "price_inc_tax", "cost_price_tax", "id", "refund_amount",
    "wrapping_name", "total_ex_tax", "bin_picking_number", "wrapping_message", "name", "quantity",
    "cost_price_ex_tax", "ebay_transaction_id", "order_id", "wrapping_cost_tax", "is_refunded",
    "fixed_shipping_cost", "order_address_id", "type", "parent_order_product_id", "depth",
    "quantity_refunded", "ebay_item_id", "base_price", "event_name", "base_cost_price", "weight",
    "price_tax", "total_tax",
]

# Fields of a discount applied to a product line, and of a chosen product option.
DISCOUNT_FIELDS = ["amount", "code", "name", "id", "target"]
OPTION_FIELDS = [
    "display_style", "display_value", "option_id", "id", "name", "value", "product_option_id",
    "display_name", "order_product_id", "type",
]
COUPON_FIELDS = ["id", "order_id", "code", "amount"]

# The order header's short form: lineage, these order fields (in source order)
# and the billing fields.
HEADER_ORDER_FIELDS = [
    "id", "customer_id", "status_id", "status", "payment_status", "payment_method",
    "currency_code", "date_created", "date_modified", "date_shipped", "items_total",
    "items_shipped", "subtotal_ex_tax", "subtotal_inc_tax", "total_ex_tax", "total_inc_tax",
    "total_tax", "discount_amount", "refunded_amount", "is_deleted",
]

# Field type rules of the order source, first match wins.
_TYPE_RULES: list[tuple[list[str], T.DataType]] = [
    (["cart_id", "external_*", "ebay_*", "*_provider_id"], T.StringType()),
    (["id", "*_id", "items_*", "quantity*", "*_count", "_sdc_sequence", "_sdc_table_version"],
     T.LongType()),
    (["is_*", "order_is_digital"], T.BooleanType()),
    (["*_tax", "*_cost", "*amount", "base_*", "coupon_discount", "currency_exchange_rate",
      "weight", "width", "height", "depth"], T.DoubleType()),
]


def order_field_type(name: str) -> T.DataType:
    """Spark type of an order-source field, by the source's naming rules."""
    for patterns, dtype in _TYPE_RULES:
        if any(fnmatchcase(name, p) for p in patterns):
            return dtype
    return T.StringType()


def _typed_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, order_field_type(n)) for n in names])


FORM_FIELD = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
BILLING_STRUCT = T.StructType(
    [T.StructField(n, order_field_type(n)) for n in BILLING_FIELDS[:-1]]
    + [T.StructField("form_fields", T.ArrayType(FORM_FIELD)), T.StructField("zip", T.StringType())]
)
SHIPPING_STRUCT = _typed_struct(SHIPPING_FIELDS)
COUPON_STRUCT = _typed_struct(COUPON_FIELDS)
DISCOUNT_STRUCT = _typed_struct(DISCOUNT_FIELDS)
OPTION_STRUCT = _typed_struct(OPTION_FIELDS)
PRODUCT_STRUCT = T.StructType(
    _typed_struct(LINE_FIELDS).fields
    + [T.StructField("applied_discounts", T.ArrayType(DISCOUNT_STRUCT)),
       T.StructField("product_options", T.ArrayType(OPTION_STRUCT))]
)

# One order document as stored one per line in the order files.
ORDER_DOC_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, order_field_type(n)) for n in LINEAGE]
    + [T.StructField(n, order_field_type(n)) for n in ORDER_FIELDS if n != "id"]
    + [T.StructField("billing_address", BILLING_STRUCT),
       T.StructField("shipping_addresses", T.ArrayType(SHIPPING_STRUCT)),
       T.StructField("coupons", T.ArrayType(COUPON_STRUCT)),
       T.StructField("products", T.ArrayType(PRODUCT_STRUCT))]
)

# Raw email event as read from the event files.
LOCATION_STRUCT = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("state", T.StringType()),
     T.StructField("city", T.StringType())]
)
EVENT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType()),
     T.StructField("emailCampaignId", T.LongType()),
     T.StructField("recipient", T.StringType()),
     T.StructField("type", T.StringType()),
     T.StructField("created", T.StringType()),
     T.StructField("url", T.StringType()),
     T.StructField("location", LOCATION_STRUCT)]
)

# The tracked engagement types, in output column order.
TRACKED_TYPES = ["SENT", "DELIVERED", "OPEN", "CLICK"]
SUMMARY_KEYS = ["emailCampaignId", "recipient"]
LATEST = "{}_latest_event_timestamp"
EARLIEST = "{}_earliest_event_timestamp"
SUMMARY_TIME_COLUMNS = [c.format(t) for t in TRACKED_TYPES for c in (LATEST, EARLIEST)]
SENT_DAY = "earliest_sent_date"
SUMMARY_COLUMNS = SUMMARY_KEYS + SUMMARY_TIME_COLUMNS + [SENT_DAY]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("emailCampaignId", T.LongType()), T.StructField("recipient", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in SUMMARY_TIME_COLUMNS]
    + [T.StructField(SENT_DAY, T.StringType())]
)

# Account export CSV: the eight fields of a record, in file order.
ACCOUNT_FIELDS = [
    "account_id", "email", "full_name", "country_code", "plan", "balance", "updated_at", "notes",
]

# Run ledger: one row per run of a job, with the files it read.
JOB_RUN_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("job_name", T.StringType()),
     T.StructField("run_date", T.DateType()), T.StructField("started_at", T.TimestampType()),
     T.StructField("ended_at", T.TimestampType()), T.StructField("status", T.StringType()),
     T.StructField("files", T.ArrayType(T.StringType()))]
)
