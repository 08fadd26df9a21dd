-- Document id and products cut to product_id, sku and discount amount and code.
SELECT id, list_transform(products, lambda p: CASE WHEN p IS NULL THEN NULL ELSE
  struct_pack(product_id := p.product_id, sku := p.sku,
    applied_discounts := list_transform(p.applied_discounts, lambda x: CASE WHEN x IS NULL THEN NULL ELSE struct_pack(amount := x.amount, code := x.code) END)) END) AS products
FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
