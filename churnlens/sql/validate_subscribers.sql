SELECT customer_id, v AS violations, CAST(len(v) AS INTEGER) AS n_violations FROM (SELECT customer_id, list_filter([CASE WHEN coalesce(length(customer_id) BETWEEN 1 AND 50, false) THEN NULL ELSE 'customer_id' END, CASE WHEN coalesce(age BETWEEN 18 AND 100, false) THEN NULL ELSE 'age' END, CASE WHEN coalesce(income_level IN ('Low', 'Medium', 'High'), false) THEN NULL ELSE 'income_level' END, CASE WHEN coalesce(number_of_subscriptions >= 1, false) THEN NULL ELSE 'number_of_subscriptions' END, CASE WHEN coalesce(tenure_months >= 0, false) THEN NULL ELSE 'tenure_months' END, CASE WHEN coalesce(monthly_total_spend >= 0, false) THEN NULL ELSE 'monthly_total_spend' END, CASE WHEN coalesce(avg_usage_hours_per_week BETWEEN 0 AND 168, false) THEN NULL ELSE 'avg_usage_hours_per_week' END, CASE WHEN coalesce(app_switch_frequency >= 0, false) THEN NULL ELSE 'app_switch_frequency' END, CASE WHEN coalesce(customer_support_interactions >= 0, false) THEN NULL ELSE 'customer_support_interactions' END, CASE WHEN coalesce(satisfaction_score BETWEEN 1 AND 10, false) THEN NULL ELSE 'satisfaction_score' END, CASE WHEN coalesce(device_type IN ('Android', 'iOS', 'Web'), false) THEN NULL ELSE 'device_type' END, CASE WHEN coalesce(payment_mode IN ('Credit Card', 'UPI', 'Debit Card', 'Wallet'), false) THEN NULL ELSE 'payment_mode' END], lambda x: x IS NOT NULL) AS v FROM subscribers)
