-- Monthly share of cancelled and missed visits per doctor and visit site (UTC months).
WITH g AS (
  SELECT doctor_id, location_id,
         CAST(year(timezone('UTC', scheduled_at)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', scheduled_at)) AS INTEGER) AS month,
         COUNT(*) AS total_appointments,
         COUNT(*) FILTER (WHERE status IN ('cancelled', 'no_show')) AS cancelled_appointments
  FROM appointment GROUP BY 1, 2, 3, 4
)
SELECT cl.name AS location_name, g.year, g.month,
       d.first_name || ' ' || d.last_name AS doctor_name, d.specialty,
       g.total_appointments, g.cancelled_appointments,
       CAST(round(CAST(g.cancelled_appointments AS DECIMAL(20,0)) * 100 / g.total_appointments, 0)
            AS INTEGER) AS no_show_percentage
FROM g JOIN doctor d ON d.doctor_id = g.doctor_id
JOIN clinic_location cl ON cl.location_id = g.location_id
