SELECT job_id, position, result_id, customer_id, churn_probability, risk_category, recommendation_type, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY result_id) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY job_id)::BIGINT AS total
  FROM bulk_results) WHERE position BETWEEN 1 AND 15
