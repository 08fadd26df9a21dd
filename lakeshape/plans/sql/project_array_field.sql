-- Parallel arrays of product ids and SKUs per document, with the currency.
SELECT list_transform(products, lambda p: p.product_id) AS product_id, list_transform(products, lambda p: p.sku) AS sku, currency_code FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
