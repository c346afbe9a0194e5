-- Every invoice of a known patient with stored amounts and remaining balance.
SELECT i.invoice_id, pt.first_name || ' ' || pt.last_name AS patient,
       i.subtotal, i.discount, i.tax, i.total_amount, i.amount_paid,
       CAST(i.total_amount - i.amount_paid AS DECIMAL(11,2)) AS balance_remaining, i.status
FROM invoice i JOIN patient pt ON pt.patient_id = i.patient_id
