WITH s AS (SELECT CAST(greatest(least(30 + 15*CASE WHEN customer_support_interactions IS NULL OR isnan(customer_support_interactions) THEN 0 ELSE CAST(customer_support_interactions AS DECIMAL(28,8)) END - 10*CASE WHEN satisfaction_score IS NULL OR isnan(satisfaction_score) THEN 0 ELSE CAST(satisfaction_score AS DECIMAL(28,8)) END + 0.02*CASE WHEN monthly_total_spend IS NULL OR isnan(monthly_total_spend) THEN 0 ELSE CAST(monthly_total_spend AS DECIMAL(28,8)) END - 0.8*CASE WHEN avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week) THEN 0 ELSE CAST(avg_usage_hours_per_week AS DECIMAL(28,8)) END, 100), 0) / 100 AS DOUBLE) AS score, will_cancel_next_3_months AS y FROM training_rows),
g AS (SELECT score AS threshold, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM s GROUP BY score),
c AS (SELECT *, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM g),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, sum(neg * ((cp - pos) + pos / 2.0)) AS w FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(cp AS DOUBLE) / P AS tpr, CAST(cn AS DOUBLE) / N AS fpr,
  CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc
FROM c CROSS JOIN t
