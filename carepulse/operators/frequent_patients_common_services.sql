-- Patients with at least 5 distinct visits in [2026-01-01, 2026-07-01) UTC, with their services
-- from most to least used (ties by name).
WITH v AS (
  SELECT DISTINCT appointment_id, patient_id FROM appointment
  WHERE scheduled_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND scheduled_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), c AS (
  SELECT patient_id, COUNT(DISTINCT appointment_id) AS appointment_count
  FROM v GROUP BY patient_id HAVING COUNT(DISTINCT appointment_id) >= 5
), used AS (
  SELECT v.patient_id, s.name, COUNT(*) AS n
  FROM v JOIN c ON c.patient_id = v.patient_id
  JOIN appointment_service aps ON aps.appointment_id = v.appointment_id
  JOIN service s ON s.service_id = aps.service_id
  GROUP BY v.patient_id, s.name
), listed AS (
  SELECT patient_id, string_agg(name, ', ' ORDER BY n DESC, name COLLATE "C") AS services
  FROM used GROUP BY patient_id
)
SELECT pt.first_name || ' ' || pt.last_name AS patient_name, pt.email, pt.phone,
       c.appointment_count, COALESCE(listed.services, '') AS services
FROM c JOIN patient pt ON pt.patient_id = c.patient_id
LEFT JOIN listed ON listed.patient_id = c.patient_id
