-- Rows per flat table over all documents.
SELECT 'order_shipping_addresses' AS table_name, count(*) AS rows FROM (SELECT unnest(shipping_addresses) FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
UNION ALL SELECT 'order_header', count(*) FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
UNION ALL SELECT 'order_coupons', count(*) FROM (SELECT unnest(coupons) FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
UNION ALL SELECT 'order_lines', count(*) FROM (SELECT unnest(products) FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d)
UNION ALL SELECT 'order_line_discounts', count(*) FROM (SELECT unnest(p.applied_discounts) FROM (SELECT unnest(products) AS p FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d) WHERE p IS NOT NULL)
