-- Monthly service-line count and revenue per service category over live visits.
SELECT CAST(date_trunc('month', (a.scheduled_at AT TIME ZONE cl.timezone)) AS DATE) AS month,
       s.service_type AS service_category,
       COUNT(*) AS total_services,
       CAST(SUM(aps.quantity * aps.unit_price) AS DECIMAL(20,2)) AS total_revenue
FROM appointment_service aps
JOIN appointment a ON a.appointment_id = aps.appointment_id
JOIN service s ON s.service_id = aps.service_id
JOIN clinic_location cl ON cl.location_id = a.location_id
WHERE a.status NOT IN ('cancelled', 'no_show')
GROUP BY 1, 2
