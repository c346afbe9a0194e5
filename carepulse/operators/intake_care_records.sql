WITH other AS (
  SELECT 'lab_order' AS table_name, lab_order_id AS row_key, 'lab_priority' AS rule FROM lab_order WHERE priority NOT IN ('routine', 'urgent', 'stat')
  UNION SELECT 'lab_order', lab_order_id, 'lab_status' FROM lab_order WHERE status NOT IN ('ordered', 'specimen_collected', 'in_progress', 'resulted', 'cancelled')
  UNION SELECT 'insurance_claim', claim_id, 'claim_status' FROM insurance_claim
    WHERE status NOT IN ('pending', 'submitted', 'acknowledged', 'approved', 'denied', 'appealed', 'paid', 'void')
  UNION SELECT 'feedback', feedback_id, 'feedback_rating' FROM feedback WHERE rating NOT BETWEEN 1 AND 5
  UNION SELECT t, k, 'orphan_patient_id' FROM (
      SELECT 'lab_order' AS t, lab_order_id AS k, patient_id AS ref FROM lab_order
      UNION ALL SELECT 'insurance_claim', claim_id, patient_id FROM insurance_claim
      UNION ALL SELECT 'feedback', feedback_id, patient_id FROM feedback)
    WHERE ref IS NOT NULL AND NOT EXISTS (FROM patient WHERE lower(patient_id) = lower(ref))
  UNION SELECT t, k, rule FROM (
      SELECT 'lab_order' AS t, lab_order_id AS k, doctor_id AS ref, 'orphan_doctor_id' AS rule FROM lab_order
      UNION ALL SELECT 'feedback', feedback_id, doctor_id, 'orphan_doctor_id' FROM feedback
      UNION ALL SELECT 'feedback', feedback_id, reviewed_by, 'orphan_reviewed_by' FROM feedback)
    WHERE ref IS NOT NULL AND NOT EXISTS (FROM doctor WHERE lower(doctor_id) = lower(ref))
  UNION SELECT t, k, 'orphan_appointment_id' FROM (
      SELECT 'lab_order' AS t, lab_order_id AS k, appointment_id AS ref FROM lab_order
      UNION ALL SELECT 'feedback', feedback_id, appointment_id FROM feedback)
    WHERE ref IS NOT NULL AND NOT EXISTS (FROM appointment WHERE lower(appointment_id) = lower(ref))
  UNION SELECT 'insurance_claim', claim_id, 'orphan_invoice_id' FROM insurance_claim c
    WHERE invoice_id IS NOT NULL AND NOT EXISTS (FROM invoice i WHERE lower(i.invoice_id) = lower(c.invoice_id))
)
FROM other
UNION
SELECT 'feedback', later.feedback_id, 'repeated_rating'
FROM feedback later JOIN feedback earlier
  ON lower(later.patient_id) = lower(earlier.patient_id) AND lower(later.appointment_id) = lower(earlier.appointment_id)
 AND (earlier.created_at, lower(earlier.feedback_id)) < (later.created_at, lower(later.feedback_id))
WHERE earlier.feedback_id NOT IN (SELECT row_key FROM other WHERE table_name = 'feedback')
