-- Coupon elements promoted to columns beside the lineage columns.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, e.id AS id, e.order_id AS order_id, e.code AS code, e.amount AS amount
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(coupons) AS e FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
