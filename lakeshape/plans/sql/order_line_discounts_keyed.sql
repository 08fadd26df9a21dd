-- Line discounts with the line order_id, product_id and sku.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, order_id, product_id, sku, x.amount AS amount, x.code AS code, x.name AS name, x.id AS id, x.target AS target
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, p.order_id AS order_id, p.product_id AS product_id, p.sku AS sku, unnest(p.applied_discounts) AS x FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(products) AS p FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d) WHERE p IS NOT NULL)
