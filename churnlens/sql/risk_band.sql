SELECT prediction_id, churn_probability, CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END AS risk_category,
  CAST(CASE WHEN CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END IN ('High','Medium') THEN 1 WHEN CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END = 'Low' THEN 0 END AS INTEGER) AS will_cancel,
  (CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END) IS DISTINCT FROM risk_category AS changed
FROM (SELECT DISTINCT prediction_id, churn_probability, risk_category FROM churn_predictions)
