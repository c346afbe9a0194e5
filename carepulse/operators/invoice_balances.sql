-- Per invoice patient: balance over all invoices and the latest issue time; balance > 0.
SELECT patient_id, MAX(issued_at) AS payment_date,
       CAST(SUM(total_amount - amount_paid) AS DECIMAL(20,2)) AS outstanding_balance
FROM invoice GROUP BY patient_id
HAVING SUM(total_amount - amount_paid) > 0
