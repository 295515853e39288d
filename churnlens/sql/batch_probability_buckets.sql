WITH bins AS (SELECT range AS i FROM range(1, 11)),
jobs AS (SELECT DISTINCT job_id FROM bulk_results),
c AS (SELECT job_id, CASE WHEN churn_probability BETWEEN 0 AND 100
                          THEN greatest(CAST(ceil(churn_probability / 10) AS INTEGER) - 1, 0) + 1 END AS b, count(*) AS n
      FROM bulk_results GROUP BY ALL)
SELECT j.job_id, CAST((i - 1) * 10 AS VARCHAR) || '-' || CAST(i * 10 AS VARCHAR) || '%' AS bucket,
  CAST(i AS INTEGER) AS bin_order, coalesce(c.n, 0)::BIGINT AS count
FROM jobs j CROSS JOIN bins LEFT JOIN c ON c.job_id = j.job_id AND c.b = bins.i
