WITH lines AS (
  SELECT job_id, count(DISTINCT line_no) FILTER (WHERE NOT blank) AS n_lines
  FROM (SELECT job_id, line_no,
               coalesce(list_bool_and(list_transform(map_values(fields), lambda x: x IS NULL OR regexp_full_match(x, '\s*'))), true) AS blank
        FROM upload_lines)
  GROUP BY job_id
), res AS (SELECT job_id, count(*) AS n_res FROM bulk_results GROUP BY job_id),
t AS (SELECT j.job_id, j.submitted_at,
             CAST(CASE WHEN l.job_id IS NOT NULL THEN coalesce(l.n_lines, 0) ELSE coalesce(r.n_res, 0) END AS BIGINT) AS total
      FROM upload_jobs j LEFT JOIN lines l ON j.job_id = l.job_id LEFT JOIN res r ON j.job_id = r.job_id)
SELECT job_id, submitted_at, total AS total_records, total AS successful_records, CAST(0 AS BIGINT) AS failed_records,
  CASE WHEN total = 0 THEN 'FAILED' ELSE 'COMPLETED' END AS outcome,
  CAST(row_number() OVER (ORDER BY submitted_at DESC, job_id) AS INTEGER) AS position
FROM t
