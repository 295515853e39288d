WITH outcome AS (
  SELECT customer_id, min(will_cancel_next_3_months) AS y FROM training_rows WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING min(will_cancel_next_3_months) = max(will_cancel_next_3_months)),
s AS (
  SELECT model_version, customer_id, y, max_by(churn_probability, prediction_id) AS p
  FROM churn_predictions JOIN outcome USING (customer_id) GROUP BY ALL),
ranked AS (
  -- Average ranks of tied scores give the area by the rank-sum formula.
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY p)
    + (count(*) OVER (PARTITION BY model_version, p) - 1) / 2.0 AS r FROM s),
c AS (
  SELECT model_version, count(*) AS customers,
    count(*) FILTER (p >= 50 AND y = 1) AS tp, count(*) FILTER (p >= 50 AND y = 0) AS fp,
    count(*) FILTER (p < 50 AND y = 0) AS tn, count(*) FILTER (p < 50 AND y = 1) AS fn,
    CAST(sum(r) FILTER (y = 1) AS DOUBLE) AS ranks
  FROM ranked GROUP BY model_version)
SELECT model_version, customers, tp, fp, tn, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS "precision",
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN tp + fn > 0 AND fp + tn > 0
    THEN (ranks - (tp + fn) * (tp + fn + 1) / 2.0) / (CAST(tp + fn AS DOUBLE) * (fp + tn)) END AS roc_auc
FROM c
