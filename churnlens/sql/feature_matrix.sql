WITH b AS (SELECT *, CAST(monthly_total_spend / (number_of_subscriptions + 0.00001) AS DOUBLE) AS spend_per_subscription, CAST(avg_usage_hours_per_week / (number_of_subscriptions + 0.00001) AS DOUBLE) AS usage_per_subscription, CAST(customer_support_interactions / (tenure_months + 0.00001) AS DOUBLE) AS interactions_per_tenure_month, CAST(avg_usage_hours_per_week * satisfaction_score AS DOUBLE) AS engagement_score, CAST(customer_support_interactions * (10 - satisfaction_score) AS DOUBLE) AS risk_indicator FROM training_rows),
m AS (SELECT median(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS m_age, median(number_of_subscriptions) FILTER (WHERE number_of_subscriptions IS NOT NULL AND NOT isnan(number_of_subscriptions)) AS m_number_of_subscriptions, median(tenure_months) FILTER (WHERE tenure_months IS NOT NULL AND NOT isnan(tenure_months)) AS m_tenure_months, median(monthly_total_spend) FILTER (WHERE monthly_total_spend IS NOT NULL AND NOT isnan(monthly_total_spend)) AS m_monthly_total_spend, median(avg_usage_hours_per_week) FILTER (WHERE avg_usage_hours_per_week IS NOT NULL AND NOT isnan(avg_usage_hours_per_week)) AS m_avg_usage_hours_per_week, median(app_switch_frequency) FILTER (WHERE app_switch_frequency IS NOT NULL AND NOT isnan(app_switch_frequency)) AS m_app_switch_frequency, median(customer_support_interactions) FILTER (WHERE customer_support_interactions IS NOT NULL AND NOT isnan(customer_support_interactions)) AS m_customer_support_interactions, median(spend_per_subscription) FILTER (WHERE spend_per_subscription IS NOT NULL AND NOT isnan(spend_per_subscription)) AS m_spend_per_subscription, median(usage_per_subscription) FILTER (WHERE usage_per_subscription IS NOT NULL AND NOT isnan(usage_per_subscription)) AS m_usage_per_subscription, median(interactions_per_tenure_month) FILTER (WHERE interactions_per_tenure_month IS NOT NULL AND NOT isnan(interactions_per_tenure_month)) AS m_interactions_per_tenure_month, median(engagement_score) FILTER (WHERE engagement_score IS NOT NULL AND NOT isnan(engagement_score)) AS m_engagement_score, median(risk_indicator) FILTER (WHERE risk_indicator IS NOT NULL AND NOT isnan(risk_indicator)) AS m_risk_indicator FROM b),
f AS (SELECT * REPLACE (CASE WHEN age IS NULL OR isnan(age) THEN m_age ELSE age END AS age, CASE WHEN number_of_subscriptions IS NULL OR isnan(number_of_subscriptions) THEN m_number_of_subscriptions ELSE number_of_subscriptions END AS number_of_subscriptions, CASE WHEN tenure_months IS NULL OR isnan(tenure_months) THEN m_tenure_months ELSE tenure_months END AS tenure_months, CASE WHEN monthly_total_spend IS NULL OR isnan(monthly_total_spend) THEN m_monthly_total_spend ELSE monthly_total_spend END AS monthly_total_spend, CASE WHEN avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week) THEN m_avg_usage_hours_per_week ELSE avg_usage_hours_per_week END AS avg_usage_hours_per_week, CASE WHEN app_switch_frequency IS NULL OR isnan(app_switch_frequency) THEN m_app_switch_frequency ELSE app_switch_frequency END AS app_switch_frequency, CASE WHEN customer_support_interactions IS NULL OR isnan(customer_support_interactions) THEN m_customer_support_interactions ELSE customer_support_interactions END AS customer_support_interactions, CASE WHEN spend_per_subscription IS NULL OR isnan(spend_per_subscription) THEN m_spend_per_subscription ELSE spend_per_subscription END AS spend_per_subscription, CASE WHEN usage_per_subscription IS NULL OR isnan(usage_per_subscription) THEN m_usage_per_subscription ELSE usage_per_subscription END AS usage_per_subscription, CASE WHEN interactions_per_tenure_month IS NULL OR isnan(interactions_per_tenure_month) THEN m_interactions_per_tenure_month ELSE interactions_per_tenure_month END AS interactions_per_tenure_month, CASE WHEN engagement_score IS NULL OR isnan(engagement_score) THEN m_engagement_score ELSE engagement_score END AS engagement_score, CASE WHEN risk_indicator IS NULL OR isnan(risk_indicator) THEN m_risk_indicator ELSE risk_indicator END AS risk_indicator) FROM b CROSS JOIN m),
s AS (SELECT avg(age) AS a_age, stddev_pop(age) AS s_age, avg(number_of_subscriptions) AS a_number_of_subscriptions, stddev_pop(number_of_subscriptions) AS s_number_of_subscriptions, avg(tenure_months) AS a_tenure_months, stddev_pop(tenure_months) AS s_tenure_months, avg(monthly_total_spend) AS a_monthly_total_spend, stddev_pop(monthly_total_spend) AS s_monthly_total_spend, avg(avg_usage_hours_per_week) AS a_avg_usage_hours_per_week, stddev_pop(avg_usage_hours_per_week) AS s_avg_usage_hours_per_week, avg(app_switch_frequency) AS a_app_switch_frequency, stddev_pop(app_switch_frequency) AS s_app_switch_frequency, avg(customer_support_interactions) AS a_customer_support_interactions, stddev_pop(customer_support_interactions) AS s_customer_support_interactions, avg(spend_per_subscription) AS a_spend_per_subscription, stddev_pop(spend_per_subscription) AS s_spend_per_subscription, avg(usage_per_subscription) AS a_usage_per_subscription, stddev_pop(usage_per_subscription) AS s_usage_per_subscription, avg(interactions_per_tenure_month) AS a_interactions_per_tenure_month, stddev_pop(interactions_per_tenure_month) AS s_interactions_per_tenure_month, avg(engagement_score) AS a_engagement_score, stddev_pop(engagement_score) AS s_engagement_score, avg(risk_indicator) AS a_risk_indicator, stddev_pop(risk_indicator) AS s_risk_indicator FROM f),
dm AS (SELECT device_type AS v FROM training_rows WHERE device_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
pm AS (SELECT payment_mode AS v FROM training_rows WHERE payment_mode IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
g AS (SELECT *, coalesce(device_type, (SELECT v FROM dm)) AS dv, coalesce(payment_mode, (SELECT v FROM pm)) AS pv FROM f),
lv AS (SELECT list_slice(list_sort(list(DISTINCT dv)), 2, 100000) AS dl, list_slice(list_sort(list(DISTINCT pv)), 2, 100000) AS pl FROM g)
SELECT customer_id,
  list_concat([CAST(CASE income_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 2 END AS DOUBLE), CASE WHEN satisfaction_score IS NULL OR isnan(satisfaction_score) THEN 3.0 ELSE satisfaction_score END, CASE WHEN discount_used IS NULL OR isnan(discount_used) THEN 0.0 ELSE discount_used END], [CASE WHEN s_age = 0 THEN age - a_age ELSE (age - a_age) / s_age END, CASE WHEN s_number_of_subscriptions = 0 THEN number_of_subscriptions - a_number_of_subscriptions ELSE (number_of_subscriptions - a_number_of_subscriptions) / s_number_of_subscriptions END, CASE WHEN s_tenure_months = 0 THEN tenure_months - a_tenure_months ELSE (tenure_months - a_tenure_months) / s_tenure_months END, CASE WHEN s_monthly_total_spend = 0 THEN monthly_total_spend - a_monthly_total_spend ELSE (monthly_total_spend - a_monthly_total_spend) / s_monthly_total_spend END, CASE WHEN s_avg_usage_hours_per_week = 0 THEN avg_usage_hours_per_week - a_avg_usage_hours_per_week ELSE (avg_usage_hours_per_week - a_avg_usage_hours_per_week) / s_avg_usage_hours_per_week END, CASE WHEN s_app_switch_frequency = 0 THEN app_switch_frequency - a_app_switch_frequency ELSE (app_switch_frequency - a_app_switch_frequency) / s_app_switch_frequency END, CASE WHEN s_customer_support_interactions = 0 THEN customer_support_interactions - a_customer_support_interactions ELSE (customer_support_interactions - a_customer_support_interactions) / s_customer_support_interactions END, CASE WHEN s_spend_per_subscription = 0 THEN spend_per_subscription - a_spend_per_subscription ELSE (spend_per_subscription - a_spend_per_subscription) / s_spend_per_subscription END, CASE WHEN s_usage_per_subscription = 0 THEN usage_per_subscription - a_usage_per_subscription ELSE (usage_per_subscription - a_usage_per_subscription) / s_usage_per_subscription END, CASE WHEN s_interactions_per_tenure_month = 0 THEN interactions_per_tenure_month - a_interactions_per_tenure_month ELSE (interactions_per_tenure_month - a_interactions_per_tenure_month) / s_interactions_per_tenure_month END, CASE WHEN s_engagement_score = 0 THEN engagement_score - a_engagement_score ELSE (engagement_score - a_engagement_score) / s_engagement_score END, CASE WHEN s_risk_indicator = 0 THEN risk_indicator - a_risk_indicator ELSE (risk_indicator - a_risk_indicator) / s_risk_indicator END],
              list_transform(dl, lambda x: CASE WHEN x = dv THEN 1.0 ELSE 0.0 END),
              list_transform(pl, lambda x: CASE WHEN x = pv THEN 1.0 ELSE 0.0 END)) AS features,
  list_concat(['income_level', 'satisfaction_score', 'discount_used', 'age', 'number_of_subscriptions', 'tenure_months', 'monthly_total_spend', 'avg_usage_hours_per_week', 'app_switch_frequency', 'customer_support_interactions', 'spend_per_subscription', 'usage_per_subscription', 'interactions_per_tenure_month', 'engagement_score', 'risk_indicator'], list_transform(dl, lambda x: 'device_type_' || x), list_transform(pl, lambda x: 'payment_mode_' || x)) AS feature_names, will_cancel_next_3_months
FROM g CROSS JOIN s CROSS JOIN lv
