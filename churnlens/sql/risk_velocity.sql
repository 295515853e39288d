WITH d AS (SELECT DISTINCT prediction_id, customer_id, churn_probability FROM churn_predictions),
h AS (SELECT customer_id, risk_score FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY evaluated_at DESC, history_id DESC) AS rn
        FROM prediction_history) WHERE rn = 1),
j AS (SELECT d.*, s.monthly_total_spend,
             CASE WHEN h.risk_score IS NULL THEN 0 ELSE coalesce(d.churn_probability, 0) - h.risk_score END AS delta
      FROM d JOIN subscribers s ON d.customer_id = s.customer_id LEFT JOIN h ON d.customer_id = h.customer_id),
k AS (SELECT *, CASE WHEN delta <= -10 THEN 'Significant Deceleration' WHEN delta <= -2 THEN 'Moderate Deceleration'
                     WHEN delta < 2 THEN 'Stable' WHEN delta < 10 THEN 'Moderate Acceleration'
                     ELSE 'Significant Acceleration' END AS category FROM j),
cats AS (SELECT * FROM (VALUES ('Significant Deceleration'), ('Moderate Deceleration'), ('Stable'),
                               ('Moderate Acceleration'), ('Significant Acceleration')) t(category)),
g AS (SELECT category, count(*) AS n, sum(monthly_total_spend) AS spend, avg(delta) AS a FROM k GROUP BY category)
SELECT c.category, coalesce(g.n, 0)::BIGINT AS customer_count,
  CAST(coalesce(g.spend, 0) AS DECIMAL(20,2)) AS total_spend,
  CAST(coalesce(round(CAST(g.a AS DECIMAL(38,10)), 2), 0) AS DECIMAL(6,2)) AS average_change
FROM cats c LEFT JOIN g ON c.category = g.category
