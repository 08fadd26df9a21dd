-- Order documents with the listed columns, every line kept.
SELECT id, _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, total_inc_tax, date_modified, status, customer_id, coupons, source_file, file_modified_at, _corrupt_record FROM order_docs
