WITH s AS (SELECT CAST(greatest(least(30 + 15*CASE WHEN customer_support_interactions IS NULL OR isnan(customer_support_interactions) THEN 0 ELSE CAST(customer_support_interactions AS DECIMAL(28,8)) END - 10*CASE WHEN satisfaction_score IS NULL OR isnan(satisfaction_score) THEN 0 ELSE CAST(satisfaction_score AS DECIMAL(28,8)) END + 0.02*CASE WHEN monthly_total_spend IS NULL OR isnan(monthly_total_spend) THEN 0 ELSE CAST(monthly_total_spend AS DECIMAL(28,8)) END - 0.8*CASE WHEN avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week) THEN 0 ELSE CAST(avg_usage_hours_per_week AS DECIMAL(28,8)) END, 100), 0) / 100 AS DOUBLE) AS score, will_cancel_next_3_months AS y FROM training_rows),
c AS (SELECT count_if(score >= 0.5 AND y = 1) AS tp, count_if(score >= 0.5 AND y <> 1) AS fp,
             count_if(score < 0.5 AND y <> 1) AS tn, count_if(score < 0.5 AND y = 1) AS fn FROM s),
k AS (SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS r1, coalesce(CAST(tn AS DOUBLE) / nullif(CAST(tn + fn AS DOUBLE), 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(CAST(tn + fp AS DOUBLE), 0), 0.0) AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, coalesce(CAST(2 * p1 * r1 AS DOUBLE) / nullif(CAST(p1 + r1 AS DOUBLE), 0), 0.0) AS f1, coalesce(CAST(2 * p0 * r0 AS DOUBLE) / nullif(CAST(p0 + r0 AS DOUBLE), 0), 0.0) AS f0 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce(CAST(p0 * s0 + p1 * s1 AS DOUBLE) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0), coalesce(CAST(r0 * s0 + r1 * s1 AS DOUBLE) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0), coalesce(CAST(f0 * s0 + f1 * s1 AS DOUBLE) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0), (s0 + s1)::BIGINT FROM f
