WITH e AS (
  SELECT DISTINCT prediction_id, churn_probability, unnest(map_keys(explainability_json)) AS feature,
         unnest(map_values(explainability_json)) AS value
  FROM churn_predictions
  WHERE model_version IS NOT NULL AND model_version <> 'rule' AND cardinality(explainability_json) > 0
), eo AS (SELECT *, coalesce(list_position(['Income_Level', 'Satisfaction_Score', 'Discount_Used', 'Age', 'Number_of_Subscriptions', 'Tenure_Months', 'Monthly_Total_Spend', 'Avg_Usage_Hours_Per_Week', 'App_Switch_Frequency', 'Customer_Support_Interactions', 'Spend_Per_Subscription', 'Usage_Per_Subscription', 'Interactions_Per_Tenure_Month', 'Engagement_Score', 'Risk_Indicator', 'Device_Type_Web', 'Device_Type_iOS', 'Payment_Mode_Debit Card', 'Payment_Mode_UPI', 'Payment_Mode_Wallet'], feature), 21) AS ord FROM e)
, imp AS (SELECT feature, avg(abs(value)) AS importance FROM eo GROUP BY feature),
st AS (SELECT min(importance) AS all_min, max(importance) AS all_max, avg(importance) AS all_mean, median(importance) AS all_median FROM imp)
SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance,
  all_min, all_max, all_mean, all_median
FROM imp CROSS JOIN st ORDER BY importance DESC, feature LIMIT 10
