SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, risk_category,
  count(*)::BIGINT AS predictions, count_if(will_cancel = 1)::BIGINT AS flagged
FROM (SELECT DISTINCT prediction_id, predicted_at, risk_category, will_cancel FROM churn_predictions)
GROUP BY 1, 2
