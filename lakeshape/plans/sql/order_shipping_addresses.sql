-- One row per shipping address element: lineage, then the 29 address fields.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, e.cost_ex_tax AS cost_ex_tax, e.street_1 AS street_1, e.items_total AS items_total, e.country AS country, e.country_iso2 AS country_iso2, e.city AS city, e.company AS company, e.handling_cost_tax AS handling_cost_tax, e.shipping_method AS shipping_method, e.handling_cost_tax_class_id AS handling_cost_tax_class_id, e.id AS id, e.email AS email, e.cost_inc_tax AS cost_inc_tax, e.order_id AS order_id, e.last_name AS last_name, e.street_2 AS street_2, e.base_handling_cost AS base_handling_cost, e.handling_cost_inc_tax AS handling_cost_inc_tax, e.first_name AS first_name, e.phone AS phone, e.state AS state, e.shipping_zone_id AS shipping_zone_id, e.handling_cost_ex_tax AS handling_cost_ex_tax, e.cost_tax AS cost_tax, e.shipping_zone_name AS shipping_zone_name, e.items_shipped AS items_shipped, e.zip AS zip, e.cost_tax_class_id AS cost_tax_class_id, e.base_cost AS base_cost
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(shipping_addresses) AS e FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
