WITH h AS (
  SELECT strftime(evaluated_at AT TIME ZONE 'UTC', '%Y-%m') AS period, count(*)::BIGINT AS total_customers,
         CAST(sum(prediction_result) AS BIGINT) AS churn_count, CAST(round(CAST(avg(risk_score) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_risk
  FROM prediction_history GROUP BY 1 HAVING strftime(evaluated_at AT TIME ZONE 'UTC', '%Y-%m') < '2026-07'
), c AS (
  SELECT '2026-07' AS period, count(*)::BIGINT AS total_customers, CAST(coalesce(sum(will_cancel), 0) AS BIGINT) AS churn_count,
         CAST(round(CAST(avg(churn_probability) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_risk
  FROM (SELECT DISTINCT prediction_id, will_cancel, churn_probability FROM churn_predictions)
), u AS (SELECT * FROM h UNION ALL SELECT * FROM c)
SELECT period, strftime(CAST(period || '-01' AS DATE), '%b %Y') AS period_label, total_customers, churn_count,
  average_risk, CAST(round(CAST(100.0 * (churn_count) / (total_customers) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS churn_rate
FROM u
