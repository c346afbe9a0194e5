-- Visits without a telehealth URL: 8 hours per (site, room, start), whole booked hours per
-- room, rolled up per site and start instant.
WITH per_room AS (
  SELECT location_id, room_id, scheduled_at, SUM(duration_mins) // 60 AS booked
  FROM appointment WHERE telehealth_url IS NULL GROUP BY 1, 2, 3
), per_start AS (
  SELECT location_id, scheduled_at, CAST(8 * COUNT(*) AS BIGINT) AS total_room_hours,
         CAST(SUM(booked) AS BIGINT) AS booked_hours
  FROM per_room GROUP BY 1, 2
)
SELECT location_id, scheduled_at, total_room_hours, booked_hours,
       CAST(100 * (booked_hours // total_room_hours) AS DECIMAL(20,1)) AS utilization_pct
FROM per_start
