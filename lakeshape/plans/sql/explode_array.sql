-- One row per coupon element beside the document id and sequence.
SELECT id, _sdc_sequence, unnest(coupons) AS coupon FROM (SELECT * FROM order_docs WHERE _corrupt_record IS NULL) d
