WITH d AS (SELECT DISTINCT prediction_id, churn_probability FROM churn_predictions WHERE churn_probability IS NOT NULL),
w AS (SELECT *, CAST(churn_probability AS DOUBLE) / 100 AS p FROM d),
h AS (SELECT *, 1.96 * sqrt(p * (1 - p) / 100) AS half FROM w)
SELECT prediction_id, churn_probability,
  CAST(round(greatest(least(CAST((p - half) * 100 AS DECIMAL(20,10)), 100), 0), 2) AS DECIMAL(5,2)) AS wald_lower,
  CAST(round(greatest(least(CAST((p + half) * 100 AS DECIMAL(20,10)), 100), 0), 2) AS DECIMAL(5,2)) AS wald_upper,
  CAST(greatest(least(churn_probability - 5, 100), 0) AS DECIMAL(5,2)) AS fixed_lower,
  CAST(greatest(least(churn_probability + 5, 100), 0) AS DECIMAL(5,2)) AS fixed_upper
FROM h
