-- Per doctor, the open slot first by date descending (undated first), then start descending.
SELECT open_slot_id, doctor_id, duration, slot_date FROM (
  SELECT availability_id AS open_slot_id, doctor_id, slot_end - slot_start AS duration, slot_date,
         ROW_NUMBER() OVER (PARTITION BY doctor_id ORDER BY slot_date DESC NULLS FIRST,
                            slot_start DESC, availability_id DESC) AS rn
  FROM doctor_availability WHERE NOT is_booked AND NOT is_blocked
) WHERE rn = 1
