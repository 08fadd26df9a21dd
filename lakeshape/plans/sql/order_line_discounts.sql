-- One row per discount of each product line: lineage and the discount.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, x.amount AS amount, x.code AS code, x.name AS name, x.id AS id, x.target AS target
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(p.applied_discounts) AS x FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(products) AS p FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d) WHERE p IS NOT NULL)
