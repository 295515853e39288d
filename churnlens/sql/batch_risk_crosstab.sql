SELECT job_id, device_type, count(*)::BIGINT AS total_customers,
  count_if(risk_category = 'Low')::BIGINT AS low_risk, count_if(risk_category = 'Medium')::BIGINT AS medium_risk,
  count_if(risk_category = 'High')::BIGINT AS high_risk,
  CAST(round(CAST(100.0 * (count_if(risk_category = 'High')) / (count(*)) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS churn_rate
FROM bulk_results GROUP BY job_id, device_type
