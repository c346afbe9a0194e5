-- Patients whose open-invoice balances, each counted once per payment row (copies of a
-- payment once), exceed 500.00, with the last payment date of those invoices.
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment),
pairs AS (
  SELECT i.patient_id, i.total_amount - i.amount_paid AS balance, p.payment_date
  FROM invoice i LEFT JOIN p ON lower(p.invoice_id) = lower(i.invoice_id)
  WHERE i.status NOT IN ('voided', 'paid')
), agg AS (
  SELECT patient_id, SUM(balance) AS total, MAX(payment_date) AS last_payment_date
  FROM pairs GROUP BY patient_id
)
SELECT pt.first_name || ' ' || pt.last_name AS patient_name, pt.email, pt.phone,
       CAST(agg.total AS DECIMAL(20,2)) AS total_outstanding, agg.last_payment_date
FROM agg JOIN patient pt ON pt.patient_id = agg.patient_id
WHERE agg.total > 500
