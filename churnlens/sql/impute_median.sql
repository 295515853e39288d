WITH b AS (SELECT customer_id, age, number_of_subscriptions, tenure_months, monthly_total_spend, avg_usage_hours_per_week, app_switch_frequency, customer_support_interactions, CAST(monthly_total_spend / (number_of_subscriptions + 0.00001) AS DOUBLE) AS spend_per_subscription, CAST(avg_usage_hours_per_week / (number_of_subscriptions + 0.00001) AS DOUBLE) AS usage_per_subscription, CAST(customer_support_interactions / (tenure_months + 0.00001) AS DOUBLE) AS interactions_per_tenure_month, CAST(avg_usage_hours_per_week * satisfaction_score AS DOUBLE) AS engagement_score, CAST(customer_support_interactions * (10 - satisfaction_score) AS DOUBLE) AS risk_indicator FROM training_rows),
m AS (SELECT median(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS m_age, median(number_of_subscriptions) FILTER (WHERE number_of_subscriptions IS NOT NULL AND NOT isnan(number_of_subscriptions)) AS m_number_of_subscriptions, median(tenure_months) FILTER (WHERE tenure_months IS NOT NULL AND NOT isnan(tenure_months)) AS m_tenure_months, median(monthly_total_spend) FILTER (WHERE monthly_total_spend IS NOT NULL AND NOT isnan(monthly_total_spend)) AS m_monthly_total_spend, median(avg_usage_hours_per_week) FILTER (WHERE avg_usage_hours_per_week IS NOT NULL AND NOT isnan(avg_usage_hours_per_week)) AS m_avg_usage_hours_per_week, median(app_switch_frequency) FILTER (WHERE app_switch_frequency IS NOT NULL AND NOT isnan(app_switch_frequency)) AS m_app_switch_frequency, median(customer_support_interactions) FILTER (WHERE customer_support_interactions IS NOT NULL AND NOT isnan(customer_support_interactions)) AS m_customer_support_interactions, median(spend_per_subscription) FILTER (WHERE spend_per_subscription IS NOT NULL AND NOT isnan(spend_per_subscription)) AS m_spend_per_subscription, median(usage_per_subscription) FILTER (WHERE usage_per_subscription IS NOT NULL AND NOT isnan(usage_per_subscription)) AS m_usage_per_subscription, median(interactions_per_tenure_month) FILTER (WHERE interactions_per_tenure_month IS NOT NULL AND NOT isnan(interactions_per_tenure_month)) AS m_interactions_per_tenure_month, median(engagement_score) FILTER (WHERE engagement_score IS NOT NULL AND NOT isnan(engagement_score)) AS m_engagement_score, median(risk_indicator) FILTER (WHERE risk_indicator IS NOT NULL AND NOT isnan(risk_indicator)) AS m_risk_indicator FROM b)
SELECT customer_id, CASE WHEN age IS NULL OR isnan(age) THEN m_age ELSE age END AS age, CASE WHEN number_of_subscriptions IS NULL OR isnan(number_of_subscriptions) THEN m_number_of_subscriptions ELSE number_of_subscriptions END AS number_of_subscriptions, CASE WHEN tenure_months IS NULL OR isnan(tenure_months) THEN m_tenure_months ELSE tenure_months END AS tenure_months, CASE WHEN monthly_total_spend IS NULL OR isnan(monthly_total_spend) THEN m_monthly_total_spend ELSE monthly_total_spend END AS monthly_total_spend, CASE WHEN avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week) THEN m_avg_usage_hours_per_week ELSE avg_usage_hours_per_week END AS avg_usage_hours_per_week, CASE WHEN app_switch_frequency IS NULL OR isnan(app_switch_frequency) THEN m_app_switch_frequency ELSE app_switch_frequency END AS app_switch_frequency, CASE WHEN customer_support_interactions IS NULL OR isnan(customer_support_interactions) THEN m_customer_support_interactions ELSE customer_support_interactions END AS customer_support_interactions, CASE WHEN spend_per_subscription IS NULL OR isnan(spend_per_subscription) THEN m_spend_per_subscription ELSE spend_per_subscription END AS spend_per_subscription, CASE WHEN usage_per_subscription IS NULL OR isnan(usage_per_subscription) THEN m_usage_per_subscription ELSE usage_per_subscription END AS usage_per_subscription, CASE WHEN interactions_per_tenure_month IS NULL OR isnan(interactions_per_tenure_month) THEN m_interactions_per_tenure_month ELSE interactions_per_tenure_month END AS interactions_per_tenure_month, CASE WHEN engagement_score IS NULL OR isnan(engagement_score) THEN m_engagement_score ELSE engagement_score END AS engagement_score, CASE WHEN risk_indicator IS NULL OR isnan(risk_indicator) THEN m_risk_indicator ELSE risk_indicator END AS risk_indicator FROM b CROSS JOIN m
