WITH s AS (SELECT customer_id, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS risk_score FROM subscribers),
b AS (SELECT *, CASE WHEN risk_score >= 70 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' WHEN risk_score IS NOT NULL THEN 'Low' END AS risk_category FROM s)
SELECT customer_id, risk_score, risk_category,
  CASE risk_category WHEN 'High' THEN 'Offer Discount' WHEN 'Medium' THEN 'Subscription Upgrade' WHEN 'Low' THEN 'No Action Required' END AS recommendation_type,
  CASE risk_category WHEN 'High' THEN 'critical' WHEN 'Medium' THEN 'high' WHEN 'Low' THEN 'low' END AS priority
FROM b
