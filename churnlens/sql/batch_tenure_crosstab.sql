SELECT job_id, tenure_bucket, count(*)::BIGINT AS total_customers,
  count_if(risk_category = 'Low')::BIGINT AS low_risk, count_if(risk_category = 'Medium')::BIGINT AS medium_risk,
  count_if(risk_category = 'High')::BIGINT AS high_risk
FROM (SELECT *, CASE WHEN tenure_months < 6 THEN '< 6m' WHEN tenure_months <= 12 THEN '6-12m'
                     WHEN tenure_months <= 24 THEN '12-24m' ELSE '24m+' END AS tenure_bucket FROM bulk_results)
GROUP BY job_id, tenure_bucket
