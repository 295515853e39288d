WITH bands AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) t(risk_category)),
jobs AS (SELECT job_id, count(*) AS total FROM bulk_results GROUP BY job_id),
c AS (SELECT job_id, risk_category, count(*) AS n FROM bulk_results GROUP BY job_id, risk_category)
SELECT j.job_id, b.risk_category, coalesce(c.n, 0)::BIGINT AS customer_count,
  CAST(round(CAST(100.0 * (coalesce(c.n, 0)) / (j.total) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS percentage
FROM jobs j CROSS JOIN bands b LEFT JOIN c ON c.job_id = j.job_id AND c.risk_category = b.risk_category
