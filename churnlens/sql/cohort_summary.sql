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
SELECT device_type, count(*)::BIGINT AS total_count,
  count_if(risk_category = 'High')::BIGINT AS high_risk_count,
  count_if(risk_category = 'Medium')::BIGINT AS medium_risk_count,
  count_if(risk_category = 'Low')::BIGINT AS low_risk_count,
  CAST(round(CAST(avg(coalesce(churn_probability, 0)) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_probability,
  CAST(round(CAST(100.0 * (count_if(risk_category = 'High')) / (count(*)) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) AS high_risk_percentage
FROM v GROUP BY device_type
