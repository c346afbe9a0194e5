-- Invoice totals by UTC month-of-year of issue, each invoice of a known visit once.
SELECT CAST(month(timezone('UTC', i.issued_at)) AS INTEGER) AS month,
       CAST(SUM(i.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM invoice i
WHERE EXISTS (SELECT 1 FROM appointment a WHERE a.appointment_id = i.appointment_id)
GROUP BY 1
