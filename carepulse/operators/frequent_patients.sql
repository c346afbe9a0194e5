-- Patients with at least 5 distinct visits from 2026-01-01T00:00Z on, with the distinct names
-- of their services in code-point order ('' for a visit without lines or an unknown service).
WITH v AS (
  SELECT DISTINCT appointment_id, patient_id FROM appointment
  WHERE scheduled_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), c AS (
  SELECT patient_id, COUNT(DISTINCT appointment_id) AS appointment_count
  FROM v GROUP BY patient_id HAVING COUNT(DISTINCT appointment_id) >= 5
), names AS (
  SELECT DISTINCT v.patient_id, COALESCE(s.name, '') AS name
  FROM v JOIN c ON c.patient_id = v.patient_id
  LEFT JOIN appointment_service aps ON aps.appointment_id = v.appointment_id
  LEFT JOIN service s ON s.service_id = aps.service_id
), listed AS (
  SELECT patient_id, string_agg(name, ', ' ORDER BY name COLLATE "C") AS services
  FROM names GROUP BY patient_id
)
SELECT pt.first_name || ' ' || pt.last_name AS patient_name, pt.email, pt.phone,
       c.appointment_count, listed.services
FROM c JOIN patient pt ON pt.patient_id = c.patient_id
JOIN listed ON listed.patient_id = c.patient_id
