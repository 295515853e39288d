WITH ids AS (SELECT DISTINCT customer_id FROM intervention_requests WHERE customer_id IS NOT NULL),
known AS (SELECT s.* FROM subscribers s JOIN ids USING (customer_id)),
latest AS (
  SELECT customer_id, max_by(struct_pack(id := prediction_id, t := predicted_at, p := churn_probability, b := risk_category,
                                         r := recommendation_type), prediction_id) AS l
  FROM churn_predictions GROUP BY customer_id),
fresh AS (
  SELECT k.*, l, CAST(round(greatest(least(30 + 15*customer_support_interactions - 10*satisfaction_score
    + 0.02*monthly_total_spend - 0.8*avg_usage_hours_per_week, 100), 0), 2) AS DECIMAL(5,2)) AS rp
  FROM known k LEFT JOIN latest USING (customer_id)),
banded AS (SELECT *, CASE WHEN rp >= 70 THEN 'High' WHEN rp >= 30 THEN 'Medium' ELSE 'Low' END AS rb FROM fresh)
SELECT customer_id, 'profile' AS item, l.id AS item_id, l.t AS item_at,
  CASE WHEN l IS NULL THEN rp ELSE l.p END AS churn_probability, CASE WHEN l IS NULL THEN rb ELSE l.b END AS risk_category,
  CASE WHEN l IS NOT NULL THEN l.r
    WHEN rb <> 'Low' AND avg_usage_hours_per_week < 10 AND monthly_total_spend > 100 THEN 'Plan Optimization'
    WHEN rb = 'High' AND customer_support_interactions >= 5 AND satisfaction_score <= 3 THEN 'High Touch Intervention'
    WHEN rb = 'High' AND tenure_months <= 3 THEN 'Early-Stage Retainer'
    WHEN rb = 'High' THEN 'Contract Win-back Offer'
    WHEN rb = 'Medium' AND satisfaction_score <= 5 THEN 'Feedback Loop & Nudge'
    WHEN rb = 'Medium' AND monthly_total_spend > 100 THEN 'Premium Account Review'
    WHEN rb = 'Medium' THEN 'Proactive Engagement Plan' ELSE 'Loyalty Reinforcement' END AS detail,
  CAST(NULL AS VARCHAR) AS status
FROM banded
UNION ALL
SELECT customer_id, 'score', history_id, evaluated_at, risk_score, risk_category, NULL, NULL
FROM prediction_history WHERE customer_id IN (SELECT customer_id FROM known)
UNION ALL
SELECT customer_id, 'offer', intervention_id, created_at, NULL, NULL, offer_type, status
FROM retention_interventions WHERE customer_id IN (SELECT customer_id FROM known)
UNION ALL
SELECT customer_id, 'unknown', NULL, NULL, NULL, NULL, NULL, NULL
FROM ids WHERE customer_id NOT IN (SELECT customer_id FROM subscribers)
