-- Patients with at least 5 distinct visits from 2026-01-15T00:00Z on, with the service id of
-- every line of those visits in text order, repeats kept; null without lines.
WITH v AS (
  SELECT DISTINCT appointment_id, patient_id FROM appointment
  WHERE scheduled_at >= TIMESTAMPTZ '2026-01-15 00:00:00+00'
), c AS (
  SELECT patient_id, COUNT(DISTINCT appointment_id) AS n_appt
  FROM v GROUP BY patient_id HAVING COUNT(DISTINCT appointment_id) >= 5
), listed AS (
  SELECT v.patient_id, string_agg(aps.service_id, ', ' ORDER BY aps.service_id COLLATE "C") AS service_list
  FROM v JOIN c ON c.patient_id = v.patient_id
  JOIN appointment_service aps ON aps.appointment_id = v.appointment_id
  GROUP BY v.patient_id
)
SELECT c.patient_id, c.n_appt, listed.service_list
FROM c LEFT JOIN listed ON listed.patient_id = c.patient_id
