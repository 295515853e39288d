WITH m AS (
  SELECT income_level, avg(satisfaction_score) AS ms, avg(avg_usage_hours_per_week) AS mu,
         avg(monthly_total_spend) AS mm, avg(customer_support_interactions) AS mp
  FROM subscribers GROUP BY income_level
)
SELECT s.customer_id, s.income_level,
  CAST(s.satisfaction_score - m.ms AS DOUBLE) AS satisfaction_gap,
  CAST(s.avg_usage_hours_per_week - m.mu AS DOUBLE) AS usage_gap,
  CAST(s.monthly_total_spend - m.mm AS DOUBLE) AS spend_gap,
  CAST(s.customer_support_interactions - m.mp AS DOUBLE) AS support_gap,
  s.satisfaction_score - m.ms >= 0 AS satisfaction_better,
  s.avg_usage_hours_per_week - m.mu >= 0 AS usage_better,
  s.monthly_total_spend - m.mm >= 0 AS spend_better,
  s.customer_support_interactions - m.mp <= 0 AS support_better
FROM subscribers s JOIN m ON s.income_level IS NOT DISTINCT FROM m.income_level
