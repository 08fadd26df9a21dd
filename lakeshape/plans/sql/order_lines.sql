-- One row per product line: lineage, then the 45 line fields.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, e.product_id AS product_id, e.cost_price_inc_tax AS cost_price_inc_tax, e.base_wrapping_cost AS base_wrapping_cost, e.total_inc_tax AS total_inc_tax, e.wrapping_cost_ex_tax AS wrapping_cost_ex_tax, e.width AS width, e.sku AS sku, e.quantity_shipped AS quantity_shipped, e.event_date AS event_date, e.return_id AS return_id, e.base_total AS base_total, e.price_ex_tax AS price_ex_tax, e.height AS height, e.option_set_id AS option_set_id, e.is_bundled_product AS is_bundled_product, e.external_id AS external_id, e.wrapping_cost_inc_tax AS wrapping_cost_inc_tax, e.price_inc_tax AS price_inc_tax, e.cost_price_tax AS cost_price_tax, e.id AS id, e.refund_amount AS refund_amount, e.wrapping_name AS wrapping_name, e.total_ex_tax AS total_ex_tax, e.bin_picking_number AS bin_picking_number, e.wrapping_message AS wrapping_message, e.name AS name, e.quantity AS quantity, e.cost_price_ex_tax AS cost_price_ex_tax, e.ebay_transaction_id AS ebay_transaction_id, e.order_id AS order_id, e.wrapping_cost_tax AS wrapping_cost_tax, e.is_refunded AS is_refunded, e.fixed_shipping_cost AS fixed_shipping_cost, e.order_address_id AS order_address_id, e.type AS type, e.parent_order_product_id AS parent_order_product_id, e.depth AS depth, e.quantity_refunded AS quantity_refunded, e.ebay_item_id AS ebay_item_id, e.base_price AS base_price, e.event_name AS event_name, e.base_cost_price AS base_cost_price, e.weight AS weight, e.price_tax AS price_tax, e.total_tax AS total_tax
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(products) AS e FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
