WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY prediction_id DESC) AS rn
    FROM churn_predictions) WHERE rn = 1
), v AS (
  SELECT s.*, l.prediction_id, l.churn_probability, l.risk_category, l.will_cancel,
         l.explainability_json, l.recommendation_type, l.recommendation_desc, l.predicted_at,
         l.model_version
  FROM subscribers s LEFT JOIN latest l ON s.customer_id = l.customer_id
)
SELECT customer_id, income_level, device_type, payment_mode, churn_probability, risk_category, will_cancel
FROM v
WHERE lower(customer_id) LIKE '%cust-1%'
  AND lower(income_level) IN ('low', 'medium')
  AND lower(device_type) IN ('ios', 'web')
  AND lower(risk_category) IN ('high', 'medium')
  AND will_cancel = 1
