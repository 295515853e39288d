SELECT job_id, position, customer_id, age, tenure_months, monthly_total_spend, avg_usage_hours_per_week,
  customer_support_interactions, satisfaction_score, churn_probability, probability_confidence_lower,
  probability_confidence_upper, will_cancel, risk_category, recommendation_type, recommendation_desc
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY result_id) AS INTEGER) AS position FROM bulk_results)
WHERE position <= 15
