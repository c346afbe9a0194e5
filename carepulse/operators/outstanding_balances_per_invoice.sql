-- Patients whose open-invoice balances, each invoice once, exceed 500.00, with the last
-- payment date of those invoices.
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment),
inv AS (
  SELECT i.invoice_id, i.patient_id, i.total_amount - i.amount_paid AS balance,
         (SELECT MAX(p.payment_date) FROM p WHERE lower(p.invoice_id) = lower(i.invoice_id)) AS last_pay
  FROM invoice i WHERE i.status NOT IN ('voided', 'paid')
), agg AS (
  SELECT patient_id, SUM(balance) AS total, MAX(last_pay) AS last_payment_date
  FROM inv GROUP BY patient_id
)
SELECT pt.first_name || ' ' || pt.last_name AS patient_name, pt.email, pt.phone,
       CAST(agg.total AS DECIMAL(20,2)) AS total_outstanding, agg.last_payment_date
FROM agg JOIN patient pt ON pt.patient_id = agg.patient_id
WHERE agg.total > 500
