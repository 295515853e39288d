WITH bands AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) t(risk_category)),
jobs AS (SELECT DISTINCT job_id FROM bulk_results),
c AS (SELECT job_id, risk_category, sum(monthly_total_spend) AS s FROM bulk_results GROUP BY job_id, risk_category)
SELECT j.job_id, b.risk_category, CAST(coalesce(c.s, 0) AS DECIMAL(20,2)) AS revenue
FROM jobs j CROSS JOIN bands b LEFT JOIN c ON c.job_id = j.job_id AND c.risk_category = b.risk_category
