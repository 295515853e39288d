WITH e AS (
  SELECT DISTINCT prediction_id, churn_probability, unnest(map_keys(explainability_json)) AS feature,
         unnest(map_values(explainability_json)) AS value
  FROM churn_predictions
  WHERE model_version IS NOT NULL AND model_version <> 'rule' AND cardinality(explainability_json) > 0
), eo AS (SELECT *, coalesce(list_position(['Income_Level', 'Satisfaction_Score', 'Discount_Used', 'Age', 'Number_of_Subscriptions', 'Tenure_Months', 'Monthly_Total_Spend', 'Avg_Usage_Hours_Per_Week', 'App_Switch_Frequency', 'Customer_Support_Interactions', 'Spend_Per_Subscription', 'Usage_Per_Subscription', 'Interactions_Per_Tenure_Month', 'Engagement_Score', 'Risk_Indicator', 'Device_Type_Web', 'Device_Type_iOS', 'Payment_Mode_Debit Card', 'Payment_Mode_UPI', 'Payment_Mode_Wallet'], feature), 21) AS ord FROM e)
SELECT prediction_id, rank, feature, value,
  CASE WHEN value > 0 THEN 'increases' WHEN value < 0 THEN 'decreases' ELSE 'neutral' END AS direction,
  CASE WHEN abs(value) < 0.1 THEN 'minimal' WHEN abs(value) < 0.5 THEN 'weak' WHEN abs(value) < 1 THEN 'moderate'
       WHEN abs(value) < 2 THEN 'strong' ELSE 'very strong' END AS strength
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY prediction_id ORDER BY abs(value) DESC, ord, feature) AS INTEGER) AS rank FROM eo)
WHERE rank <= 5
