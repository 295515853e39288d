WITH src AS (SELECT * FROM subscribers s WHERE NOT EXISTS (SELECT 1 FROM churn_predictions p WHERE p.customer_id = s.customer_id)),
mx AS (SELECT coalesce(max(prediction_id), 0) AS m FROM churn_predictions),
p AS (SELECT *, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS churn_probability FROM src),
b AS (SELECT *, CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END AS risk_category FROM p)
SELECT customer_id, CAST(m + row_number() OVER (ORDER BY customer_id) AS BIGINT) AS prediction_id,
  churn_probability, risk_category, CAST(CASE WHEN risk_category IN ('High','Medium') THEN 1 WHEN risk_category = 'Low' THEN 0 END AS INTEGER) AS will_cancel, CASE
    WHEN risk_category IN ('High','Medium') AND avg_usage_hours_per_week < 10 AND monthly_total_spend > 100 THEN 'Plan Optimization'
    WHEN risk_category = 'High' AND customer_support_interactions >= 5 AND satisfaction_score <= 3 THEN 'High Touch Intervention'
    WHEN risk_category = 'High' AND tenure_months <= 3 THEN 'Early-Stage Retainer'
    WHEN risk_category = 'High' THEN 'Contract Win-back Offer'
    WHEN risk_category = 'Medium' AND satisfaction_score <= 5 THEN 'Feedback Loop & Nudge'
    WHEN risk_category = 'Medium' AND monthly_total_spend > 100 THEN 'Premium Account Review'
    WHEN risk_category = 'Medium' THEN 'Proactive Engagement Plan'
    WHEN risk_category = 'Low' THEN 'Loyalty Reinforcement' END AS recommendation_type,
  MAP(['Customer_Support_Interactions', 'Satisfaction_Score', 'Avg_Usage_Hours_Per_Week', 'Monthly_Total_Spend'],
      [CAST(round(0.1 * coalesce(customer_support_interactions, 0), 2) AS DOUBLE),
       CAST(round(0.1 * (6 - coalesce(satisfaction_score, 0)), 2) AS DOUBLE),
       CAST(round(-0.02 * coalesce(avg_usage_hours_per_week, 0), 2) AS DOUBLE),
       CAST(round(0.002 * coalesce(monthly_total_spend, 0), 2) AS DOUBLE)]) AS explainability_json, TIMESTAMPTZ '2027-01-10 00:00:00+00' AS predicted_at, 'rule' AS model_version
FROM b CROSS JOIN mx
