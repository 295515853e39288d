SELECT customer_id, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS risk_score FROM subscribers
