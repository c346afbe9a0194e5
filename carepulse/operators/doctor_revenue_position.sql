-- Invoice totals per doctor where the invoice's patient is the visit's; unique positions.
SELECT a.doctor_id, CAST(SUM(i.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(i.total_amount) DESC, a.doctor_id) AS INTEGER) AS rank
FROM invoice i JOIN appointment a
  ON a.appointment_id = i.appointment_id AND a.patient_id = i.patient_id
GROUP BY a.doctor_id
