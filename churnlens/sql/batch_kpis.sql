SELECT job_id, count(*)::BIGINT AS total_customers,
  count_if(will_cancel = 1)::BIGINT AS predicted_churn_customers,
  count_if(risk_category = 'High')::BIGINT AS high_risk_customers,
  CAST(round(CAST(avg(churn_probability) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_churn_risk,
  CAST(round(CAST(avg(satisfaction_score) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS average_satisfaction,
  CAST(round(CAST(avg(monthly_total_spend) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS average_monthly_spend,
  CAST(round(CAST(avg(tenure_months) AS DECIMAL(38,10)), 1) AS DECIMAL(6,1)) AS average_tenure_months,
  CAST(coalesce(sum(CASE WHEN will_cancel = 1 THEN monthly_total_spend END), 0) AS DECIMAL(20,2)) AS monthly_revenue_at_risk
FROM bulk_results GROUP BY job_id
