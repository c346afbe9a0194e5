-- All-time invoice totals per visit doctor, voided included, with shared ranks.
SELECT a.doctor_id, CAST(SUM(i.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(RANK() OVER (ORDER BY SUM(i.total_amount) DESC) AS INTEGER) AS doctor_rank
FROM invoice i JOIN appointment a ON a.appointment_id = i.appointment_id
GROUP BY a.doctor_id
