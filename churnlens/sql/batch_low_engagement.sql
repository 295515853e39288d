SELECT job_id, rank, result_id, customer_id, churn_probability, risk_category, monthly_total_spend, avg_usage_hours_per_week FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY churn_probability DESC, result_id) AS INTEGER) AS rank
  FROM bulk_results WHERE risk_category = 'High' AND avg_usage_hours_per_week < 12) WHERE rank <= 10
