WITH latest AS (
  SELECT customer_id, max_by(struct_pack(id := prediction_id, b := risk_category, r := recommendation_type), prediction_id) AS l
  FROM churn_predictions GROUP BY customer_id),
chosen AS (
  SELECT customer_id, l.id AS prediction_id, l.r AS offer_type
  FROM subscribers JOIN latest USING (customer_id)
  WHERE l.b = 'High' AND length(l.r) <= 50 AND regexp_matches(l.r, '\S')
    AND customer_id NOT IN (SELECT customer_id FROM retention_interventions WHERE status IN ('planned', 'sent', 'accepted')))
SELECT (SELECT coalesce(max(intervention_id), 0) FROM retention_interventions)
    + row_number() OVER (ORDER BY customer_id) AS intervention_id,
  customer_id, prediction_id, offer_type, 'planned' AS status,
  TIMESTAMP '2027-01-10 00:00:00' AS created_at, TIMESTAMP '2027-01-10 00:00:00' AS updated_at
FROM chosen
