WITH l AS (
SELECT 'customer_id' AS column_name, contains(lower('customer_id'), 'cancel') OR contains(lower('customer_id'), 'churn') OR contains(lower('customer_id'), 'target') OR contains(lower('customer_id'), 'prediction') OR contains(lower('customer_id'), 'customer_id') OR contains(lower('customer_id'), 'cust_id') OR contains(lower('customer_id'), 'uuid') AS name_flag, CAST(NULL AS DOUBLE) AS correlation
UNION ALL
SELECT 'age' AS column_name, contains(lower('age'), 'cancel') OR contains(lower('age'), 'churn') OR contains(lower('age'), 'target') OR contains(lower('age'), 'prediction') OR contains(lower('age'), 'customer_id') OR contains(lower('age'), 'cust_id') OR contains(lower('age'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT age AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE age IS NOT NULL AND NOT isnan(age))) AS correlation
UNION ALL
SELECT 'income_level' AS column_name, contains(lower('income_level'), 'cancel') OR contains(lower('income_level'), 'churn') OR contains(lower('income_level'), 'target') OR contains(lower('income_level'), 'prediction') OR contains(lower('income_level'), 'customer_id') OR contains(lower('income_level'), 'cust_id') OR contains(lower('income_level'), 'uuid') AS name_flag, CAST(NULL AS DOUBLE) AS correlation
UNION ALL
SELECT 'number_of_subscriptions' AS column_name, contains(lower('number_of_subscriptions'), 'cancel') OR contains(lower('number_of_subscriptions'), 'churn') OR contains(lower('number_of_subscriptions'), 'target') OR contains(lower('number_of_subscriptions'), 'prediction') OR contains(lower('number_of_subscriptions'), 'customer_id') OR contains(lower('number_of_subscriptions'), 'cust_id') OR contains(lower('number_of_subscriptions'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT number_of_subscriptions AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE number_of_subscriptions IS NOT NULL AND NOT isnan(number_of_subscriptions))) AS correlation
UNION ALL
SELECT 'tenure_months' AS column_name, contains(lower('tenure_months'), 'cancel') OR contains(lower('tenure_months'), 'churn') OR contains(lower('tenure_months'), 'target') OR contains(lower('tenure_months'), 'prediction') OR contains(lower('tenure_months'), 'customer_id') OR contains(lower('tenure_months'), 'cust_id') OR contains(lower('tenure_months'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT tenure_months AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE tenure_months IS NOT NULL AND NOT isnan(tenure_months))) AS correlation
UNION ALL
SELECT 'monthly_total_spend' AS column_name, contains(lower('monthly_total_spend'), 'cancel') OR contains(lower('monthly_total_spend'), 'churn') OR contains(lower('monthly_total_spend'), 'target') OR contains(lower('monthly_total_spend'), 'prediction') OR contains(lower('monthly_total_spend'), 'customer_id') OR contains(lower('monthly_total_spend'), 'cust_id') OR contains(lower('monthly_total_spend'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT monthly_total_spend AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE monthly_total_spend IS NOT NULL AND NOT isnan(monthly_total_spend))) AS correlation
UNION ALL
SELECT 'avg_usage_hours_per_week' AS column_name, contains(lower('avg_usage_hours_per_week'), 'cancel') OR contains(lower('avg_usage_hours_per_week'), 'churn') OR contains(lower('avg_usage_hours_per_week'), 'target') OR contains(lower('avg_usage_hours_per_week'), 'prediction') OR contains(lower('avg_usage_hours_per_week'), 'customer_id') OR contains(lower('avg_usage_hours_per_week'), 'cust_id') OR contains(lower('avg_usage_hours_per_week'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT avg_usage_hours_per_week AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE avg_usage_hours_per_week IS NOT NULL AND NOT isnan(avg_usage_hours_per_week))) AS correlation
UNION ALL
SELECT 'app_switch_frequency' AS column_name, contains(lower('app_switch_frequency'), 'cancel') OR contains(lower('app_switch_frequency'), 'churn') OR contains(lower('app_switch_frequency'), 'target') OR contains(lower('app_switch_frequency'), 'prediction') OR contains(lower('app_switch_frequency'), 'customer_id') OR contains(lower('app_switch_frequency'), 'cust_id') OR contains(lower('app_switch_frequency'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT app_switch_frequency AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE app_switch_frequency IS NOT NULL AND NOT isnan(app_switch_frequency))) AS correlation
UNION ALL
SELECT 'customer_support_interactions' AS column_name, contains(lower('customer_support_interactions'), 'cancel') OR contains(lower('customer_support_interactions'), 'churn') OR contains(lower('customer_support_interactions'), 'target') OR contains(lower('customer_support_interactions'), 'prediction') OR contains(lower('customer_support_interactions'), 'customer_id') OR contains(lower('customer_support_interactions'), 'cust_id') OR contains(lower('customer_support_interactions'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT customer_support_interactions AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE customer_support_interactions IS NOT NULL AND NOT isnan(customer_support_interactions))) AS correlation
UNION ALL
SELECT 'satisfaction_score' AS column_name, contains(lower('satisfaction_score'), 'cancel') OR contains(lower('satisfaction_score'), 'churn') OR contains(lower('satisfaction_score'), 'target') OR contains(lower('satisfaction_score'), 'prediction') OR contains(lower('satisfaction_score'), 'customer_id') OR contains(lower('satisfaction_score'), 'cust_id') OR contains(lower('satisfaction_score'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT satisfaction_score AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE satisfaction_score IS NOT NULL AND NOT isnan(satisfaction_score))) AS correlation
UNION ALL
SELECT 'discount_used' AS column_name, contains(lower('discount_used'), 'cancel') OR contains(lower('discount_used'), 'churn') OR contains(lower('discount_used'), 'target') OR contains(lower('discount_used'), 'prediction') OR contains(lower('discount_used'), 'customer_id') OR contains(lower('discount_used'), 'cust_id') OR contains(lower('discount_used'), 'uuid') AS name_flag, (SELECT abs(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0)) FROM (SELECT discount_used AS x, CAST(will_cancel_next_3_months AS DOUBLE) AS y FROM training_rows WHERE discount_used IS NOT NULL AND NOT isnan(discount_used))) AS correlation
UNION ALL
SELECT 'device_type' AS column_name, contains(lower('device_type'), 'cancel') OR contains(lower('device_type'), 'churn') OR contains(lower('device_type'), 'target') OR contains(lower('device_type'), 'prediction') OR contains(lower('device_type'), 'customer_id') OR contains(lower('device_type'), 'cust_id') OR contains(lower('device_type'), 'uuid') AS name_flag, CAST(NULL AS DOUBLE) AS correlation
UNION ALL
SELECT 'payment_mode' AS column_name, contains(lower('payment_mode'), 'cancel') OR contains(lower('payment_mode'), 'churn') OR contains(lower('payment_mode'), 'target') OR contains(lower('payment_mode'), 'prediction') OR contains(lower('payment_mode'), 'customer_id') OR contains(lower('payment_mode'), 'cust_id') OR contains(lower('payment_mode'), 'uuid') AS name_flag, CAST(NULL AS DOUBLE) AS correlation
)
SELECT column_name, name_flag, correlation, coalesce(correlation > 0.95, false) AS corr_flag, name_flag OR coalesce(correlation > 0.95, false) AS leaky FROM l
