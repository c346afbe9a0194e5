-- Slots left-joined to visits on doctor and site; minutes summed per slot site and weekday.
WITH pairs AS (
  SELECT da.location_id, da.day_of_week, da.slot_start, da.slot_end, a.mode, a.duration_mins
  FROM doctor_availability da
  LEFT JOIN appointment a ON a.doctor_id = da.doctor_id AND a.location_id = da.location_id
), agg AS (
  SELECT location_id, day_of_week,
         SUM(CAST(slot_end - slot_start AS DOUBLE) / 60.0) AS available_time,
         COALESCE(SUM(CAST(duration_mins AS DOUBLE)) FILTER (WHERE mode = 'in_person'), 0.0) AS duration_mins
  FROM pairs GROUP BY 1, 2
)
SELECT location_id, day_of_week, available_time, duration_mins,
       CAST(duration_mins AS DOUBLE) / available_time * 100.0 AS utilization_pct
FROM agg
