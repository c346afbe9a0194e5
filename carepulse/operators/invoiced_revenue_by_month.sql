-- Invoice totals by UTC month-of-year of issue, counted once per service line of the visit.
SELECT CAST(month(timezone('UTC', i.issued_at)) AS INTEGER) AS month,
       CAST(SUM(i.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM invoice i
JOIN appointment a ON a.appointment_id = i.appointment_id
JOIN appointment_service aps ON aps.appointment_id = a.appointment_id
JOIN service s ON s.service_id = aps.service_id
GROUP BY 1
