-- Monthly share of cancelled visits per doctor and site, unrounded (UTC months).
SELECT doctor_id, location_id,
       CAST(year(timezone('UTC', scheduled_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', scheduled_at)) AS INTEGER) AS month,
       COUNT(*) AS total_appointments,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_appointments,
       CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) * 100.0 / COUNT(*)
         AS no_show_percentage
FROM appointment GROUP BY 1, 2, 3, 4
