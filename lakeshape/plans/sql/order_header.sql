-- One row per document: lineage, 20 order fields, 12 billing fields.
SELECT _sdc_batched_at, _sdc_table_version, _sdc_received_at, _sdc_sequence, date_shipped, total_inc_tax, items_total, currency_code, payment_method, id, date_modified, discount_amount, refunded_amount, total_ex_tax, subtotal_inc_tax, status, status_id, customer_id, is_deleted, payment_status, items_shipped, date_created, total_tax, subtotal_ex_tax, billing_address.street_1 AS street_1, billing_address.country AS country, billing_address.country_iso2 AS country_iso2, billing_address.city AS city, billing_address.company AS company, billing_address.email AS email, billing_address.last_name AS last_name, billing_address.street_2 AS street_2, billing_address.first_name AS first_name, billing_address.phone AS phone, billing_address.state AS state, billing_address.zip AS zip
FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
