-- Open (not voided or paid) invoice balance per known patient.
SELECT pt.patient_id, pt.first_name || ' ' || pt.last_name AS patient_name,
       CAST(SUM(i.total_amount - i.amount_paid) AS DECIMAL(20,2)) AS outstanding_balance
FROM invoice i JOIN patient pt ON pt.patient_id = i.patient_id
WHERE i.status NOT IN ('voided', 'paid')
GROUP BY pt.patient_id, pt.first_name, pt.last_name
