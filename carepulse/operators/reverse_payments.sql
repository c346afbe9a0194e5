WITH paid AS (
  SELECT DISTINCT ON (payment_id) lower(invoice_id) AS invoice, amount, payment_method,
         payment_method = 'check' AND payment_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS bounced
  FROM payment ORDER BY payment_id, seq
),
sums AS (
  SELECT invoice, count(*) FILTER (bounced) AS n, sum(amount) FILTER (bounced) AS gone,
         coalesce(sum(CASE WHEN payment_method = 'refund' THEN -amount ELSE amount END) FILTER (NOT bounced), 0) AS net
  FROM paid GROUP BY invoice HAVING count(*) FILTER (bounced) > 0
)
SELECT i.invoice_id, n AS withdrawn_payments, gone AS withdrawn_amount,
       CASE WHEN i.status IN ('voided', 'collections') THEN i.amount_paid ELSE net END AS amount_paid,
       CASE WHEN i.status IN ('voided', 'collections') THEN i.status WHEN net <= 0 THEN 'issued'
            WHEN net >= i.total_amount THEN 'paid' ELSE 'partially_paid' END AS status
FROM invoice i JOIN sums ON invoice = lower(i.invoice_id)
