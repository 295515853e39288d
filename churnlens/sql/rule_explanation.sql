SELECT customer_id, MAP(['Customer_Support_Interactions', 'Satisfaction_Score', 'Avg_Usage_Hours_Per_Week', 'Monthly_Total_Spend'],
      [CAST(round(0.1 * coalesce(customer_support_interactions, 0), 2) AS DOUBLE),
       CAST(round(0.1 * (6 - coalesce(satisfaction_score, 0)), 2) AS DOUBLE),
       CAST(round(-0.02 * coalesce(avg_usage_hours_per_week, 0), 2) AS DOUBLE),
       CAST(round(0.002 * coalesce(monthly_total_spend, 0), 2) AS DOUBLE)]) AS explainability_json FROM subscribers
