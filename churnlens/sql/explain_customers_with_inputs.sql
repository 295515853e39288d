WITH latest AS (
  SELECT customer_id, max_by(struct_pack(m := explainability_json, v := model_version), prediction_id) AS l
  FROM churn_predictions GROUP BY customer_id),
e AS (
  SELECT s.*, unnest(map_keys(l.m)) AS feature, unnest(map_values(l.m)) AS attribution
  FROM subscribers s JOIN latest USING (customer_id)
  WHERE l.v IS NOT NULL AND l.v <> 'rule' AND cardinality(l.m) > 0),
o AS (SELECT *, coalesce(list_position(['Income_Level', 'Satisfaction_Score', 'Discount_Used', 'Age', 'Number_of_Subscriptions', 'Tenure_Months', 'Monthly_Total_Spend', 'Avg_Usage_Hours_Per_Week', 'App_Switch_Frequency', 'Customer_Support_Interactions', 'Spend_Per_Subscription', 'Usage_Per_Subscription', 'Interactions_Per_Tenure_Month', 'Engagement_Score', 'Risk_Indicator', 'Device_Type_Web', 'Device_Type_iOS', 'Payment_Mode_Debit Card', 'Payment_Mode_UPI', 'Payment_Mode_Wallet'], feature), 21) AS ord
  FROM e WHERE attribution IS NOT NULL AND NOT isnan(attribution))
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY abs(attribution) DESC, ord, feature) AS INTEGER) AS rank,
  feature, attribution,
  CASE feature WHEN 'Income_Level' THEN income_level WHEN 'Satisfaction_Score' THEN satisfaction_score::VARCHAR
    WHEN 'Discount_Used' THEN discount_used::VARCHAR WHEN 'Age' THEN age::VARCHAR
    WHEN 'Number_of_Subscriptions' THEN number_of_subscriptions::VARCHAR WHEN 'Tenure_Months' THEN tenure_months::VARCHAR
    WHEN 'Monthly_Total_Spend' THEN monthly_total_spend::VARCHAR
    WHEN 'Avg_Usage_Hours_Per_Week' THEN avg_usage_hours_per_week::VARCHAR
    WHEN 'App_Switch_Frequency' THEN app_switch_frequency::VARCHAR
    WHEN 'Customer_Support_Interactions' THEN customer_support_interactions::VARCHAR ELSE 'N/A' END AS original_value
FROM o
