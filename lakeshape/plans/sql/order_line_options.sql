-- One row per chosen option of each product line, keyed to the line.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, order_id, product_id, x.display_style AS display_style, x.display_value AS display_value, x.option_id AS option_id, x.id AS id, x.name AS name, x.value AS value, x.product_option_id AS product_option_id, x.display_name AS display_name, x.order_product_id AS order_product_id, x.type AS type
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, p.order_id AS order_id, p.product_id AS product_id, unnest(p.product_options) AS x FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(products) AS p FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d) WHERE p IS NOT NULL)
