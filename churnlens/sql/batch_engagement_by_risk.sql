SELECT job_id, risk_category,
  CAST(round(CAST(avg(avg_usage_hours_per_week) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS avg_usage_hours,
  CAST(round(CAST(avg(customer_support_interactions) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS avg_support_interactions,
  CAST(round(CAST(avg(app_switch_frequency) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS avg_app_switches
FROM bulk_results WHERE risk_category IN ('Low', 'Medium', 'High') GROUP BY job_id, risk_category
