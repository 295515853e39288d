WITH t AS (SELECT * REPLACE (regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id) FROM training_rows),
d AS (SELECT DISTINCT * FROM t WHERE customer_id IS NOT NULL AND customer_id <> ''),
one AS (SELECT * FROM d WHERE customer_id IN (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1)),
l AS (SELECT customer_id, CASE WHEN (age IS NOT NULL AND NOT isnan(age)) AND age > -2147483649 AND age < 2147483648 THEN CAST(trunc(age) AS INTEGER) ELSE 35 END AS age, CASE WHEN (number_of_subscriptions IS NOT NULL AND NOT isnan(number_of_subscriptions)) AND number_of_subscriptions > -2147483649 AND number_of_subscriptions < 2147483648 THEN CAST(trunc(number_of_subscriptions) AS INTEGER) ELSE 1 END AS number_of_subscriptions, CASE WHEN (tenure_months IS NOT NULL AND NOT isnan(tenure_months)) AND tenure_months > -2147483649 AND tenure_months < 2147483648 THEN CAST(trunc(tenure_months) AS INTEGER) ELSE 12 END AS tenure_months, CASE WHEN (app_switch_frequency IS NOT NULL AND NOT isnan(app_switch_frequency)) AND app_switch_frequency > -2147483649 AND app_switch_frequency < 2147483648 THEN CAST(trunc(app_switch_frequency) AS INTEGER) ELSE 5 END AS app_switch_frequency, CASE WHEN (customer_support_interactions IS NOT NULL AND NOT isnan(customer_support_interactions)) AND customer_support_interactions > -2147483649 AND customer_support_interactions < 2147483648 THEN CAST(trunc(customer_support_interactions) AS INTEGER) ELSE 3 END AS customer_support_interactions, CASE WHEN (satisfaction_score IS NOT NULL AND NOT isnan(satisfaction_score)) AND satisfaction_score > -2147483649 AND satisfaction_score < 2147483648 THEN CAST(trunc(satisfaction_score) AS INTEGER) ELSE 3 END AS satisfaction_score, CASE WHEN (monthly_total_spend IS NOT NULL AND NOT isnan(monthly_total_spend)) AND abs(round(CAST(monthly_total_spend AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(CAST(monthly_total_spend AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE 75.00 END AS monthly_total_spend, CASE WHEN (avg_usage_hours_per_week IS NOT NULL AND NOT isnan(avg_usage_hours_per_week)) AND abs(round(CAST(avg_usage_hours_per_week AS DECIMAL(38,10)), 2)) < 1000 THEN CAST(round(CAST(avg_usage_hours_per_week AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) ELSE 15.00 END AS avg_usage_hours_per_week, coalesce(income_level, 'Medium') AS income_level, coalesce(device_type, 'Mobile') AS device_type, coalesce(payment_mode, 'UPI') AS payment_mode, coalesce(discount_used IS NOT NULL AND NOT isnan(discount_used) AND discount_used = 1, false) AS discount_used FROM one),
p AS (SELECT *, CAST(round(greatest(least(30 + 15*coalesce(customer_support_interactions,0) - 10*coalesce(satisfaction_score,0) + 0.02*coalesce(monthly_total_spend,0) - 0.8*coalesce(avg_usage_hours_per_week,0), 100), 0), 2) AS DECIMAL(5,2)) AS churn_probability FROM l),
b AS (SELECT *, CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END AS risk_category FROM p)
SELECT customer_id, age, income_level, number_of_subscriptions, tenure_months, monthly_total_spend, avg_usage_hours_per_week,
  app_switch_frequency, customer_support_interactions, satisfaction_score, discount_used, device_type, payment_mode,
  churn_probability, risk_category, CAST(CASE WHEN risk_category IN ('High','Medium') THEN 1 WHEN risk_category = 'Low' THEN 0 END AS INTEGER) AS will_cancel,
  CASE risk_category WHEN 'High' THEN 'Offer Discount' WHEN 'Medium' THEN 'Subscription Upgrade' ELSE 'No Action Required' END AS recommendation_type
FROM b
