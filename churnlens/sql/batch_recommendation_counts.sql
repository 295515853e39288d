SELECT job_id, recommendation_type, count(*)::BIGINT AS count,
  CAST(row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, recommendation_type) AS INTEGER) AS rank
FROM bulk_results GROUP BY job_id, recommendation_type
