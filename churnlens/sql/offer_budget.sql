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
SELECT recommendation_type, count(*)::BIGINT AS eligible_customers,
  CAST(round(CAST(avg(churn_probability) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_churn_probability,
  CAST(sum(monthly_total_spend) AS DECIMAL(20,2)) AS monthly_value_affected,
  CAST(round(sum(CASE WHEN recommendation_type IN ('Offer Discount') THEN 0.20 * monthly_total_spend ELSE 0 END), 2) AS DECIMAL(20,2)) AS estimated_monthly_discount_cost
FROM v GROUP BY recommendation_type
