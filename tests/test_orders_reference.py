import pytest

from lakeshape.plans import orders

CASES = {
    "order_shipping_addresses": orders.shipping_addresses_query,
    "order_header": orders.header_query,
    "order_header_with_form_fields": orders.header_with_form_fields_query,
    "order_coupons": orders.coupons_query,
    "expand_struct": orders.expand_struct_query,
    "explode_array": orders.explode_array_query,
    "order_lines": orders.lines_query,
    "order_line_discounts": orders.line_discounts_query,
    "order_line_discounts_keyed": orders.line_discounts_keyed_query,
    "order_line_options": orders.line_options_query,
    "order_form_fields": orders.form_fields_query,
    "order_docs_rejects": orders.rejects_query,
    "select_fields": orders.select_fields_query,
    "flatten_struct": orders.flatten_struct_query,
    "project_array_field": orders.project_array_field_query,
    "select_nested_fields": orders.select_nested_fields_query,
    "unnest_keep_parent": orders.unnest_keep_parent_query,
    "order_header_current": orders.header_current_query,
    "order_lines_current": orders.lines_current_query,
    "scan_json_recursive": orders.document_columns_query,
    "orders_incremental_normalize": orders.incremental_normalize_query,
    "normalize_orders": orders.normalize_query,
    "order_status_summary": orders.status_summary_query,
    "order_lines_nested": orders.lines_nested_query,
    "order_shipping_addresses_current": orders.shipping_addresses_current_query,
    "order_coupons_current": orders.coupons_current_query,
}


# Tied latest versions that differ may resolve either way, so the current
# tables are checked on the odd tables by a property test instead.
EXACT_ON_ODD = sorted(set(CASES) - {"order_header_current", "order_lines_current", "order_status_summary",
                                    "order_shipping_addresses_current", "order_coupons_current"})


def test_sampled_lines_do_not_depend_on_file_splits(spark, lake_mid):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, orders.bernoulli_sample_query(spark, lake_mid).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    full = orders.lines_query(spark, lake_mid).count()
    assert samples[0] == samples[1] and 0.07 * full < len(samples[0]) < 0.13 * full
