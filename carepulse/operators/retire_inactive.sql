WITH labs AS (SELECT DISTINCT lower(lab_order_id) AS id, lower(doctor_id) AS doctor_id FROM lab_order),
needed AS (
  SELECT 'clinic_location' AS t, lower(location_id) AS k FROM appointment
  UNION SELECT 'doctor', lower(doctor_id) FROM appointment
  UNION SELECT 'doctor', lower(doctor_id) FROM prescription
  UNION SELECT 'doctor', doctor_id FROM labs
  UNION SELECT 'service', lower(service_id) FROM appointment_service
),
asked AS (
  SELECT 'clinic_location' AS table_name, location_id AS row_key FROM clinic_location WHERE NOT is_active
  UNION SELECT 'room', room_id FROM room WHERE NOT is_active
  UNION SELECT 'doctor', doctor_id FROM doctor WHERE NOT is_active
  UNION SELECT 'service', service_id FROM service WHERE NOT is_active
),
site_rooms AS (SELECT DISTINCT lower(room_id) AS room, lower(location_id) AS site FROM room),
-- One row for each row deleted with a request (d) or value cleared by it (c).
effects AS (
  SELECT 'clinic_location' AS t, site AS k, 'd' AS kind FROM site_rooms
  UNION ALL SELECT 'clinic_location', lower(location_id), 'd' FROM doctor_availability
  UNION ALL SELECT 'clinic_location', lower(location_id), 'c' FROM doctor
  UNION ALL SELECT 'clinic_location', site, 'c' FROM appointment JOIN site_rooms ON lower(room_id) = room
  UNION ALL SELECT 'room', lower(room_id), 'c' FROM appointment
  UNION ALL SELECT 'doctor', lower(doctor_id), 'd' FROM doctor_availability
  UNION ALL SELECT 'doctor', lower(doctor_id), 'c' FROM feedback
  UNION ALL SELECT 'doctor', lower(reviewed_by), 'c' FROM feedback
)
SELECT table_name, row_key,
       CASE WHEN n.k IS NULL THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN n.k IS NULL THEN count(*) FILTER (kind = 'd') ELSE 0 END AS deleted_rows,
       CASE WHEN n.k IS NULL THEN count(*) FILTER (kind = 'c') ELSE 0 END AS cleared_references
FROM asked
LEFT JOIN needed n ON n.t = table_name AND n.k = lower(row_key)
LEFT JOIN effects e ON e.t = table_name AND e.k = lower(row_key)
GROUP BY table_name, row_key, n.k
