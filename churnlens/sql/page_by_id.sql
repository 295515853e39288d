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
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN CAST(customer_id AS DECIMAL(38,0)) ELSE 0 END, customer_id) AS INTEGER) AS position,
         customer_id, churn_probability, risk_category, count(*) OVER ()::BIGINT AS total
  FROM v) WHERE position BETWEEN 21 AND 40
