-- Active doctors ranked by billed non-voided invoice totals of live visits dated in the home
-- site's zone between 2026-01-01 and 2026-03-31; one count per (visit, invoice) pair.
WITH d AS (
  SELECT d.*, cl.name AS primary_location, cl.timezone AS tz
  FROM doctor d LEFT JOIN clinic_location cl ON cl.location_id = d.location_id
  WHERE d.is_active
), pairs AS (
  SELECT d.doctor_id, a.appointment_id, i.total_amount
  FROM d
  JOIN appointment a ON a.doctor_id = d.doctor_id
   AND a.status NOT IN ('cancelled', 'no_show')
   AND CAST((a.scheduled_at AT TIME ZONE d.tz) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
  LEFT JOIN invoice i ON i.appointment_id = a.appointment_id AND i.status <> 'voided'
), agg AS (
  SELECT doctor_id, COUNT(appointment_id) AS n, SUM(total_amount) AS billed
  FROM pairs GROUP BY doctor_id
)
SELECT CAST(RANK() OVER (ORDER BY COALESCE(agg.billed, 0) DESC) AS INTEGER) AS revenue_rank,
       d.first_name || ' ' || d.last_name AS doctor_name, d.specialty, d.primary_location,
       COALESCE(agg.n, 0) AS total_appointments,
       CAST(COALESCE(agg.billed, 0) AS DECIMAL(20,2)) AS total_billed
FROM d LEFT JOIN agg ON agg.doctor_id = d.doctor_id
