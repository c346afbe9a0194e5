-- As the standard leaderboard, but visits are dated in the visit site's zone and counted once.
WITH d AS (
  SELECT d.*, cl.name AS primary_location
  FROM doctor d LEFT JOIN clinic_location cl ON cl.location_id = d.location_id
  WHERE d.is_active
), visits AS (
  SELECT a.appointment_id, a.doctor_id
  FROM appointment a JOIN clinic_location vl ON vl.location_id = a.location_id
  WHERE a.status NOT IN ('cancelled', 'no_show')
    AND CAST((a.scheduled_at AT TIME ZONE vl.timezone) AS DATE)
        BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
), agg AS (
  SELECT v.doctor_id, COUNT(DISTINCT v.appointment_id) AS n, SUM(i.total_amount) AS billed
  FROM visits v LEFT JOIN invoice i ON i.appointment_id = v.appointment_id AND i.status <> 'voided'
  GROUP BY v.doctor_id
)
SELECT CAST(RANK() OVER (ORDER BY COALESCE(agg.billed, 0) DESC) AS INTEGER) AS revenue_rank,
       d.first_name || ' ' || d.last_name AS doctor_name, d.specialty, d.primary_location,
       COALESCE(agg.n, 0) AS total_appointments,
       CAST(COALESCE(agg.billed, 0) AS DECIMAL(20,2)) AS total_billed
FROM d LEFT JOIN agg ON agg.doctor_id = d.doctor_id
