-- Coupons of each order id latest version.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, e.id AS id, e.order_id AS order_id, e.code AS code, e.amount AS amount
FROM (SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, unnest(coupons) AS e FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST, _sdc_received_at DESC NULLS LAST) AS rn
   FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d WHERE id IS NOT NULL) WHERE rn = 1) c)
