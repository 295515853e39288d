WITH e AS (
  SELECT DISTINCT prediction_id, churn_probability, unnest(map_keys(explainability_json)) AS feature,
         unnest(map_values(explainability_json)) AS value
  FROM churn_predictions
  WHERE model_version IS NOT NULL AND model_version <> 'rule' AND cardinality(explainability_json) > 0
), eo AS (SELECT *, coalesce(list_position(['Income_Level', 'Satisfaction_Score', 'Discount_Used', 'Age', 'Number_of_Subscriptions', 'Tenure_Months', 'Monthly_Total_Spend', 'Avg_Usage_Hours_Per_Week', 'App_Switch_Frequency', 'Customer_Support_Interactions', 'Spend_Per_Subscription', 'Usage_Per_Subscription', 'Interactions_Per_Tenure_Month', 'Engagement_Score', 'Risk_Indicator', 'Device_Type_Web', 'Device_Type_iOS', 'Payment_Mode_Debit Card', 'Payment_Mode_UPI', 'Payment_Mode_Wallet'], feature), 21) AS ord FROM e)
, f AS (SELECT DISTINCT feature, ord FROM eo),
pairs AS (SELECT a.feature AS feature1, b.feature AS feature2 FROM f a JOIN f b
          ON a.ord < b.ord OR (a.ord = b.ord AND a.feature < b.feature)),
j AS (SELECT a.feature AS feature1, b.feature AS feature2, a.value AS x, b.value AS y
      FROM eo a JOIN eo b ON a.prediction_id = b.prediction_id),
c AS (SELECT feature1, feature2,
             CASE WHEN count(*) >= 2 AND stddev_pop(x) > 1e-12 AND stddev_pop(y) > 1e-12
                  THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
      FROM j GROUP BY feature1, feature2)
SELECT p.feature1, p.feature2, coalesce(c.r, 0.0) AS correlation,
  CASE WHEN c.r IS NULL THEN 'Insufficient data' WHEN abs(c.r) > 0.7 THEN 'Strong interaction'
       WHEN abs(c.r) > 0.4 THEN 'Moderate interaction' WHEN abs(c.r) > 0.2 THEN 'Weak interaction'
       ELSE 'No significant interaction' END AS interpretation
FROM pairs p LEFT JOIN c ON p.feature1 = c.feature1 AND p.feature2 = c.feature2
