-- Current orders (latest version per id) per status and currency.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC NULLS LAST,
      _sdc_batched_at DESC NULLS LAST, _sdc_received_at DESC NULLS LAST) AS rn
    FROM order_docs WHERE _corrupt_record IS NULL AND id IS NOT NULL) WHERE rn = 1)
SELECT status, currency_code, count(*) AS orders, round(sum(total_inc_tax), 2) AS total_inc_tax,
  round(sum(refunded_amount), 2) AS refunded_amount, sum(items_total) AS items_total,
  max(_sdc_sequence) AS latest_sequence
FROM latest GROUP BY status, currency_code
