-- One row per product line with parent columns; colliding line fields prefixed products_.
SELECT id, _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, base_wrapping_cost, total_inc_tax, wrapping_cost_ex_tax, external_id, wrapping_cost_inc_tax, total_ex_tax, wrapping_cost_tax, total_tax, p.product_id AS product_id, p.base_wrapping_cost AS products_base_wrapping_cost, p.total_inc_tax AS products_total_inc_tax, p.wrapping_cost_ex_tax AS products_wrapping_cost_ex_tax, p.sku AS sku, p.price_ex_tax AS price_ex_tax, p.external_id AS products_external_id, p.wrapping_cost_inc_tax AS products_wrapping_cost_inc_tax, p.price_inc_tax AS price_inc_tax, p.id AS products_id, p.total_ex_tax AS products_total_ex_tax, p.name AS name, p.quantity AS quantity, p.order_id AS order_id, p.wrapping_cost_tax AS products_wrapping_cost_tax, p.type AS type, p.total_tax AS products_total_tax
FROM (SELECT *, unnest(products) AS p FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
