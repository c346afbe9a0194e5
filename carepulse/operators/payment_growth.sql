-- Top 10 doctors by growth of payments from month 5 to month 6 (UTC, years merged),
-- refunds added like income; null growth first, ties by doctor id.
WITH p AS (
  SELECT DISTINCT ON (payment_id) * FROM payment
), per_doctor AS (
  SELECT a.doctor_id,
         CAST(COALESCE(SUM(p.amount) FILTER (WHERE month(timezone('UTC', p.payment_date)) = 5), 0)
              AS DECIMAL(20,2)) AS first_month,
         CAST(COALESCE(SUM(p.amount) FILTER (WHERE month(timezone('UTC', p.payment_date)) = 6), 0)
              AS DECIMAL(20,2)) AS second_month
  FROM p JOIN invoice i ON lower(i.invoice_id) = lower(p.invoice_id)
  JOIN appointment a ON a.appointment_id = i.appointment_id
  GROUP BY a.doctor_id
)
SELECT doctor_id, first_month, second_month,
       CASE WHEN first_month <> 0 THEN
         CAST(second_month - first_month AS DOUBLE) / CAST(first_month AS DOUBLE) * 100.0 END
         AS growth_rate
FROM per_doctor
ORDER BY growth_rate DESC NULLS FIRST, doctor_id
LIMIT 10
