-- One row per billing form field: lineage, order id, name, value.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, order_id, x.name AS name, x.value AS value
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, id AS order_id, unnest(billing_address.form_fields) AS x FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d WHERE billing_address IS NOT NULL)
