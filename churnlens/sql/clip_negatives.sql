SELECT customer_id,
  CASE WHEN avg_usage_hours_per_week < 0 THEN 0.0 ELSE avg_usage_hours_per_week END AS avg_usage_hours_per_week,
  CASE WHEN monthly_total_spend < 0 THEN 0.0 ELSE monthly_total_spend END AS monthly_total_spend
FROM training_rows
