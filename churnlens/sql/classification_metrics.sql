WITH s AS (SELECT CAST(greatest(least(30 + 15*CASE WHEN customer_support_interactions IS NULL OR isnan(customer_support_interactions) THEN 0 ELSE CAST(customer_support_interactions AS DECIMAL(28,8)) END - 10*CASE WHEN satisfaction_score IS NULL OR isnan(satisfaction_score) THEN 0 ELSE CAST(satisfaction_score AS DECIMAL(28,8)) END + 0.02*CASE WHEN monthly_total_spend IS NULL OR isnan(monthly_total_spend) THEN 0 ELSE CAST(monthly_total_spend AS DECIMAL(28,8)) END - 0.8*CASE WHEN avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week) THEN 0 ELSE CAST(avg_usage_hours_per_week AS DECIMAL(28,8)) END, 100), 0) / 100 AS DOUBLE) AS score, will_cancel_next_3_months AS y FROM training_rows),
c AS (SELECT count_if(score >= 0.5 AND y = 1) AS tp, count_if(score >= 0.5 AND y <> 1) AS fp,
             count_if(score < 0.5 AND y <> 1) AS tn, count_if(score < 0.5 AND y = 1) AS fn FROM s)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
  coalesce(CAST(tp + tn AS DOUBLE) / nullif(CAST(tp + fp + tn + fn AS DOUBLE), 0), 0.0) AS accuracy, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
  coalesce(CAST(2 * coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) * coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS DOUBLE) / nullif(CAST(coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) + coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS DOUBLE), 0), 0.0) AS f1
FROM c
