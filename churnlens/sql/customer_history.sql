SELECT history_id, customer_id, risk_score, risk_category, prediction_result, evaluated_at,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY evaluated_at DESC, history_id DESC) AS INTEGER) AS recency
FROM prediction_history
