-- Visits of any status per doctor.
SELECT doctor_id, COUNT(*) AS total_appointments FROM appointment GROUP BY doctor_id
