SELECT customer_id,
  CAST(CASE income_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 2 END AS DOUBLE) AS income_level,
  CASE WHEN satisfaction_score IS NULL OR isnan(satisfaction_score) THEN 3.0 ELSE satisfaction_score END AS satisfaction_score,
  CASE WHEN discount_used IS NULL OR isnan(discount_used) THEN 0.0 ELSE discount_used END AS discount_used
FROM training_rows
