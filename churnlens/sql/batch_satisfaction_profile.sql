SELECT job_id, satisfaction_score, count(*)::BIGINT AS total_customers,
  CAST(round(CAST(avg(churn_probability) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS avg_churn_probability,
  CAST(round(CAST(avg(customer_support_interactions) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS avg_support_interactions
FROM bulk_results GROUP BY job_id, satisfaction_score
