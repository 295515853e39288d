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
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS INTEGER) AS position,
  customer_id, age, tenure_months, monthly_total_spend, avg_usage_hours_per_week, customer_support_interactions,
  satisfaction_score, CAST(CAST(round(churn_probability, 1) AS DECIMAL(5,1)) AS VARCHAR) || '%' AS churn_probability_text,
  risk_category, recommendation_type, recommendation_desc
FROM v WHERE risk_category = 'High'
