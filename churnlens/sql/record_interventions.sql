WITH r AS (SELECT DISTINCT * FROM intervention_requests),
ok AS (SELECT * FROM r WHERE customer_id IN (SELECT customer_id FROM subscribers)
         AND (status IS NULL OR status IN ('planned', 'sent', 'accepted', 'ignored', 'retained', 'churned', 'cancelled'))
         AND length(offer_type) BETWEEN 1 AND 50),
mx AS (SELECT coalesce(max(intervention_id), 0) AS m FROM retention_interventions)
SELECT intervention_id, CAST(NULL AS BIGINT) AS request_id, customer_id, prediction_id, offer_type, status, notes, created_by,
  created_at, updated_at, outcome_at FROM retention_interventions
UNION ALL
SELECT CAST(m + row_number() OVER (ORDER BY request_id) AS BIGINT), request_id, customer_id, prediction_id, offer_type,
  coalesce(status, 'planned'), notes, created_by, requested_at, requested_at, CAST(NULL AS TIMESTAMPTZ)
FROM ok CROSS JOIN mx
