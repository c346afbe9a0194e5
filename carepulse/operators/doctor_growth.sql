-- Top 10 eligible doctors by July 2026 line revenue (visit site's local month) against June.
WITH rev AS (
  SELECT a.doctor_id,
         CAST(date_trunc('month', (a.scheduled_at AT TIME ZONE cl.timezone)) AS DATE) AS m,
         aps.quantity * aps.unit_price AS amount
  FROM appointment a
  JOIN clinic_location cl ON cl.location_id = a.location_id
  JOIN appointment_service aps ON aps.appointment_id = a.appointment_id
  WHERE a.status NOT IN ('cancelled', 'no_show')
), per AS (
  SELECT doctor_id,
         CAST(round(COALESCE(SUM(amount) FILTER (WHERE m = DATE '2026-07-01'), 0), 2) AS DECIMAL(18,2)) AS this_m,
         CAST(round(COALESCE(SUM(amount) FILTER (WHERE m = DATE '2026-06-01'), 0), 2) AS DECIMAL(18,2)) AS last_m
  FROM rev GROUP BY doctor_id
), elig AS (
  SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, d.specialty,
         per.this_m, per.last_m
  FROM per JOIN doctor d ON d.doctor_id = per.doctor_id
  JOIN clinic_location cl ON cl.location_id = d.location_id
  WHERE d.is_active AND per.this_m > 0
)
SELECT doctor_name, specialty,
       CAST(this_m AS DECIMAL(20,2)) AS revenue_this_month,
       CAST(last_m AS DECIMAL(20,2)) AS revenue_last_month,
       CAST(this_m - last_m AS DECIMAL(20,2)) AS revenue_delta,
       CAST(CASE WHEN last_m <> 0 THEN round((this_m - last_m) * 100 / last_m, 1) END
            AS DECIMAL(20,1)) AS growth_pct,
       CAST(RANK() OVER (ORDER BY this_m DESC) AS INTEGER) AS revenue_rank
FROM elig
ORDER BY this_m DESC, doctor_id
LIMIT 10
