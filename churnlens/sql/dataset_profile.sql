WITH t AS (SELECT count(*) AS n, count_if(will_cancel_next_3_months = 1) AS pos, count_if(will_cancel_next_3_months = 0) AS neg FROM training_rows)
SELECT 'customer_id' AS column_name, (SELECT count_if(customer_id IS NULL) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'age' AS column_name, (SELECT count_if(age IS NULL OR isnan(age)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'income_level' AS column_name, (SELECT count_if(income_level IS NULL) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'number_of_subscriptions' AS column_name, (SELECT count_if(number_of_subscriptions IS NULL OR isnan(number_of_subscriptions)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'tenure_months' AS column_name, (SELECT count_if(tenure_months IS NULL OR isnan(tenure_months)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'monthly_total_spend' AS column_name, (SELECT count_if(monthly_total_spend IS NULL OR isnan(monthly_total_spend)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'avg_usage_hours_per_week' AS column_name, (SELECT count_if(avg_usage_hours_per_week IS NULL OR isnan(avg_usage_hours_per_week)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'app_switch_frequency' AS column_name, (SELECT count_if(app_switch_frequency IS NULL OR isnan(app_switch_frequency)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'customer_support_interactions' AS column_name, (SELECT count_if(customer_support_interactions IS NULL OR isnan(customer_support_interactions)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'satisfaction_score' AS column_name, (SELECT count_if(satisfaction_score IS NULL OR isnan(satisfaction_score)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'discount_used' AS column_name, (SELECT count_if(discount_used IS NULL OR isnan(discount_used)) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'device_type' AS column_name, (SELECT count_if(device_type IS NULL) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'payment_mode' AS column_name, (SELECT count_if(payment_mode IS NULL) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
UNION ALL
SELECT 'will_cancel_next_3_months' AS column_name, (SELECT count_if(will_cancel_next_3_months IS NULL) FROM training_rows)::BIGINT AS null_count, n::BIGINT AS row_count, pos::BIGINT AS positive_count, neg::BIGINT AS negative_count FROM t
