WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY prediction_id DESC) AS rn
    FROM churn_predictions) WHERE rn = 1
), v AS (
  SELECT s.*, l.prediction_id, l.churn_probability, l.risk_category, l.will_cancel,
         l.explainability_json, l.recommendation_type, l.recommendation_desc, l.predicted_at,
         l.model_version
  FROM subscribers s LEFT JOIN latest l ON s.customer_id = l.customer_id
)
, r AS (
  SELECT *, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS rp FROM v
), b AS (SELECT *, CASE WHEN rp >= 70 THEN 'High' WHEN rp >= 30 THEN 'Medium' WHEN rp IS NOT NULL THEN 'Low' END AS rb FROM r),
o AS (
  SELECT customer_id, prediction_id IS NULL AS scored_now,
    CASE WHEN prediction_id IS NULL THEN rp ELSE churn_probability END AS p,
    CASE WHEN prediction_id IS NULL THEN rb ELSE risk_category END AS risk_category,
    CASE WHEN prediction_id IS NULL THEN CAST(CASE WHEN rb IN ('High','Medium') THEN 1 WHEN rb = 'Low' THEN 0 END AS INTEGER) ELSE will_cancel END AS will_cancel,
    CASE WHEN prediction_id IS NULL THEN CASE
    WHEN rb IN ('High','Medium') AND avg_usage_hours_per_week < 10 AND monthly_total_spend > 100 THEN 'Plan Optimization'
    WHEN rb = 'High' AND customer_support_interactions >= 5 AND satisfaction_score <= 3 THEN 'High Touch Intervention'
    WHEN rb = 'High' AND tenure_months <= 3 THEN 'Early-Stage Retainer'
    WHEN rb = 'High' THEN 'Contract Win-back Offer'
    WHEN rb = 'Medium' AND satisfaction_score <= 5 THEN 'Feedback Loop & Nudge'
    WHEN rb = 'Medium' AND monthly_total_spend > 100 THEN 'Premium Account Review'
    WHEN rb = 'Medium' THEN 'Proactive Engagement Plan'
    WHEN rb = 'Low' THEN 'Loyalty Reinforcement' END ELSE recommendation_type END AS recommendation_type,
    CASE WHEN prediction_id IS NULL THEN MAP(['Customer_Support_Interactions', 'Satisfaction_Score', 'Avg_Usage_Hours_Per_Week', 'Monthly_Total_Spend'],
      [CAST(round(0.1 * coalesce(customer_support_interactions, 0), 2) AS DOUBLE),
       CAST(round(0.1 * (6 - coalesce(satisfaction_score, 0)), 2) AS DOUBLE),
       CAST(round(-0.02 * coalesce(avg_usage_hours_per_week, 0), 2) AS DOUBLE),
       CAST(round(0.002 * coalesce(monthly_total_spend, 0), 2) AS DOUBLE)]) ELSE explainability_json END AS explainability_json
  FROM b)
SELECT customer_id, CAST(p AS DECIMAL(5,2)) AS churn_probability,
  CAST(greatest(least(p - 5, 100), 0) AS DECIMAL(5,2)) AS probability_confidence_lower,
  CAST(greatest(least(p + 5, 100), 0) AS DECIMAL(5,2)) AS probability_confidence_upper,
  risk_category, will_cancel, recommendation_type, explainability_json, scored_now
FROM o
