WITH sc AS (
  SELECT * FROM whatif_scenarios
  WHERE (satisfaction_score IS NULL OR satisfaction_score BETWEEN 1 AND 10)
    AND (customer_support_interactions IS NULL OR customer_support_interactions BETWEEN 0 AND 15)
    AND (monthly_total_spend IS NULL OR monthly_total_spend >= 0)
), o AS (
  SELECT s.customer_id, sc.scenario_id, s.tenure_months, s.avg_usage_hours_per_week,
    CAST(round(greatest(least(30 + 15*coalesce(s.customer_support_interactions,0) - 10*coalesce(s.satisfaction_score,0) + 0.02*coalesce(s.monthly_total_spend,0) - 0.8*coalesce(s.avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS baseline_probability,
    coalesce(sc.satisfaction_score, s.satisfaction_score) AS satisfaction_score,
    coalesce(sc.customer_support_interactions, s.customer_support_interactions) AS customer_support_interactions,
    coalesce(sc.monthly_total_spend, s.monthly_total_spend) AS monthly_total_spend
  FROM subscribers s CROSS JOIN sc
), p AS (SELECT *, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS churn_probability FROM o),
b AS (SELECT *, CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END AS risk_category FROM p)
SELECT customer_id, scenario_id, baseline_probability, churn_probability,
  CAST(churn_probability - baseline_probability AS DECIMAL(6,2)) AS change, risk_category,
  CAST(CASE WHEN risk_category IN ('High','Medium') THEN 1 WHEN risk_category = 'Low' THEN 0 END AS INTEGER) AS will_cancel, CASE
    WHEN risk_category IN ('High','Medium') AND avg_usage_hours_per_week < 10 AND monthly_total_spend > 100 THEN 'Plan Optimization'
    WHEN risk_category = 'High' AND customer_support_interactions >= 5 AND satisfaction_score <= 3 THEN 'High Touch Intervention'
    WHEN risk_category = 'High' AND tenure_months <= 3 THEN 'Early-Stage Retainer'
    WHEN risk_category = 'High' THEN 'Contract Win-back Offer'
    WHEN risk_category = 'Medium' AND satisfaction_score <= 5 THEN 'Feedback Loop & Nudge'
    WHEN risk_category = 'Medium' AND monthly_total_spend > 100 THEN 'Premium Account Review'
    WHEN risk_category = 'Medium' THEN 'Proactive Engagement Plan'
    WHEN risk_category = 'Low' THEN 'Loyalty Reinforcement' END AS recommendation_type
FROM b
