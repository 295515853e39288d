WITH d AS (SELECT DISTINCT prediction_id, customer_id, churn_probability, risk_category FROM churn_predictions),
l AS (SELECT *, lag(prediction_id) OVER w AS previous_prediction_id, lag(churn_probability) OVER w AS pp,
             lag(risk_category) OVER w AS pc
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY prediction_id)),
c AS (SELECT *, CASE WHEN previous_prediction_id IS NULL THEN 0
                     ELSE coalesce(churn_probability, 0) - coalesce(pp, 0) END AS chg FROM l)
SELECT prediction_id, customer_id, previous_prediction_id, CAST(chg AS DECIMAL(6,2)) AS probability_change,
  CASE WHEN previous_prediction_id IS NULL THEN 'new' WHEN chg > 5 THEN 'increasing'
       WHEN chg < -5 THEN 'decreasing' ELSE 'stable' END AS trend,
  previous_prediction_id IS NOT NULL AND risk_category IS DISTINCT FROM pc AS category_changed
FROM c
