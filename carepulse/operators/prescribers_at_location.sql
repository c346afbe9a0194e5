-- At the site named 'Harborview Family Clinic', the 3 doctors with the fewest visit-linked
-- prescriptions (ties broken by doctor id).
SELECT doctor_id FROM (
  SELECT p.doctor_id, COUNT(*) AS n
  FROM prescription p JOIN appointment a ON a.appointment_id = p.appointment_id
  JOIN clinic_location cl ON cl.location_id = a.location_id
  WHERE cl.name = 'Harborview Family Clinic'
  GROUP BY p.doctor_id
) ORDER BY n ASC, doctor_id LIMIT 3
