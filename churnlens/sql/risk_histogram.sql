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
SELECT CAST((b - 1) * 10 AS VARCHAR) || '-' || CAST(b * 10 AS VARCHAR) || '%' AS risk_bucket,
  CAST(b AS INTEGER) AS bin_order, count(*)::BIGINT AS customer_count,
  CAST(round(CAST(100.0 * (count(*)) / (sum(count(*)) OVER ()) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS percentage
FROM (SELECT CASE WHEN churn_probability IS NULL THEN 10
                  WHEN churn_probability < 10 THEN 1 WHEN churn_probability < 20 THEN 2
                  WHEN churn_probability < 30 THEN 3 WHEN churn_probability < 40 THEN 4
                  WHEN churn_probability < 50 THEN 5 WHEN churn_probability < 60 THEN 6
                  WHEN churn_probability < 70 THEN 7 WHEN churn_probability < 80 THEN 8
                  WHEN churn_probability < 90 THEN 9 ELSE 10 END AS b FROM v)
GROUP BY b
