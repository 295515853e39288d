WITH d AS (SELECT DISTINCT prediction_id, model_version, churn_probability, will_cancel, risk_category
           FROM churn_predictions WHERE model_version IN ('v1.3.0', 'v2.0.0-lr', 'rule'))
SELECT model_version, count(*)::BIGINT AS prediction_count,
  CAST(round(CAST(avg(churn_probability) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS average_churn_probability,
  count_if(will_cancel = 1)::BIGINT AS predicted_churn_count,
  CAST(round(CAST(100.0 * (count_if(will_cancel = 1)) / (count(*)) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS predicted_churn_rate,
  count_if(risk_category = 'High')::BIGINT AS high_count,
  count_if(risk_category = 'Medium')::BIGINT AS medium_count,
  count_if(risk_category = 'Low')::BIGINT AS low_count
FROM d GROUP BY model_version
