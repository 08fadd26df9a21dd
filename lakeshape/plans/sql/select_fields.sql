-- Allow-listed top-level document fields that exist, in list order.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, id, status, customer_id, date_modified FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
