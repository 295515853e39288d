SELECT customer_id,
  CAST(monthly_total_spend / (number_of_subscriptions + 0.00001) AS DOUBLE) AS spend_per_subscription,
  CAST(avg_usage_hours_per_week / (number_of_subscriptions + 0.00001) AS DOUBLE) AS usage_per_subscription,
  CAST(customer_support_interactions / (tenure_months + 0.00001) AS DOUBLE) AS interactions_per_tenure_month,
  CAST(avg_usage_hours_per_week * satisfaction_score AS DOUBLE) AS engagement_score,
  CAST(customer_support_interactions * (10 - satisfaction_score) AS DOUBLE) AS risk_indicator
FROM training_rows
