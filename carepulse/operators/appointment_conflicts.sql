-- Pairs of live visits double-booking one doctor or one room.
WITH v AS (
  SELECT appointment_id, doctor_id, room_id, scheduled_at AS s,
         scheduled_at + to_minutes(CAST(duration_mins AS BIGINT)) AS e
  FROM appointment WHERE status NOT IN ('cancelled', 'no_show')
)
SELECT 'doctor' AS conflict_type, x.appointment_id AS appointment_1, y.appointment_id AS appointment_2,
       d.first_name || ' ' || d.last_name AS conflict_on,
       x.s AS appt_1_start, x.e AS appt_1_end, y.s AS appt_2_start, y.e AS appt_2_end
FROM v x JOIN v y ON x.doctor_id = y.doctor_id AND x.appointment_id < y.appointment_id
 AND x.s < y.e AND y.s < x.e
JOIN doctor d ON d.doctor_id = x.doctor_id
UNION ALL
SELECT 'room', x.appointment_id, y.appointment_id,
       cl.name || ' — Room ' || r.room_number,
       x.s, x.e, y.s, y.e
FROM v x JOIN v y ON x.room_id = y.room_id AND x.appointment_id < y.appointment_id
 AND x.s < y.e AND y.s < x.e
JOIN room r ON r.room_id = x.room_id
JOIN clinic_location cl ON cl.location_id = r.location_id
