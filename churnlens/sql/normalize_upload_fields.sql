WITH k AS (
  SELECT DISTINCT job_id, line_no,
    map_from_entries(list_transform(map_entries(fields), lambda e: {'key': regexp_replace(e.key, '^\x{FEFF}', ''), 'value': e.value})) AS f
  FROM upload_lines
  WHERE NOT coalesce(list_bool_and(list_transform(map_values(fields), lambda x: x IS NULL OR regexp_full_match(x, '\s*'))), true)
), c AS (
  SELECT job_id, line_no,
    coalesce(nullif(map_extract_value(f, 'customer_id'), ''), nullif(map_extract_value(f, 'Customer ID'), ''), nullif(map_extract_value(f, 'Customer_ID'), '')) AS r_customer_id,
    coalesce(nullif(map_extract_value(f, 'age'), ''), nullif(map_extract_value(f, 'Age'), '')) AS r_age,
    coalesce(nullif(map_extract_value(f, 'income_level'), ''), nullif(map_extract_value(f, 'Income_Level'), ''), nullif(map_extract_value(f, 'Income Level'), '')) AS r_income_level,
    coalesce(nullif(map_extract_value(f, 'number_of_subscriptions'), ''), nullif(map_extract_value(f, 'Number_of_Subscriptions'), ''), nullif(map_extract_value(f, 'Number of Subscriptions'), '')) AS r_number_of_subscriptions,
    coalesce(nullif(map_extract_value(f, 'tenure_months'), ''), nullif(map_extract_value(f, 'Tenure_Months'), ''), nullif(map_extract_value(f, 'Tenure (Months)'), '')) AS r_tenure_months,
    coalesce(nullif(map_extract_value(f, 'monthly_total_spend'), ''), nullif(map_extract_value(f, 'Monthly_Total_Spend'), ''), nullif(map_extract_value(f, 'Monthly Spend ($)'), '')) AS r_monthly_total_spend,
    coalesce(nullif(map_extract_value(f, 'avg_usage_hours_per_week'), ''), nullif(map_extract_value(f, 'Avg_Usage_Hours_Per_Week'), ''), nullif(map_extract_value(f, 'Weekly Usage (Hrs)'), '')) AS r_avg_usage_hours_per_week,
    coalesce(nullif(map_extract_value(f, 'app_switch_frequency'), ''), nullif(map_extract_value(f, 'App_Switch_Frequency'), '')) AS r_app_switch_frequency,
    coalesce(nullif(map_extract_value(f, 'customer_support_interactions'), ''), nullif(map_extract_value(f, 'Customer_Support_Interactions'), ''), nullif(map_extract_value(f, 'Support Tickets'), '')) AS r_customer_support_interactions,
    coalesce(nullif(map_extract_value(f, 'satisfaction_score'), ''), nullif(map_extract_value(f, 'Satisfaction_Score'), ''), nullif(map_extract_value(f, 'Satisfaction (1-5)'), '')) AS r_satisfaction_score,
    coalesce(nullif(map_extract_value(f, 'discount_used'), ''), nullif(map_extract_value(f, 'Discount_Used'), ''), nullif(map_extract_value(f, 'Discount Used'), '')) AS r_discount_used,
    coalesce(nullif(map_extract_value(f, 'device_type'), ''), nullif(map_extract_value(f, 'Device_Type'), ''), nullif(map_extract_value(f, 'Device Type'), '')) AS r_device_type,
    coalesce(nullif(map_extract_value(f, 'payment_mode'), ''), nullif(map_extract_value(f, 'Payment_Mode'), ''), nullif(map_extract_value(f, 'Payment Mode'), '')) AS r_payment_mode
  FROM k
), n AS (
  SELECT job_id, line_no,
    CASE WHEN regexp_replace(coalesce(r_customer_id, ''), '^[ \t]+|[ \t]+$', '', 'g') = '' THEN 'UNKNOWN'
         ELSE regexp_replace(r_customer_id, '^[ \t]+|[ \t]+$', '', 'g') END AS customer_id,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 35 END AS age,
    coalesce(r_income_level, 'Medium') AS income_level,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_number_of_subscriptions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 1 END AS number_of_subscriptions,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_tenure_months, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 12 END AS tenure_months,
    CASE WHEN abs(round(CASE WHEN regexp_full_match(regexp_replace(r_monthly_total_spend, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_monthly_total_spend, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) END, 2)) < 100000000 THEN CAST(round(CASE WHEN regexp_full_match(regexp_replace(r_monthly_total_spend, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_monthly_total_spend, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) END, 2) AS DECIMAL(10,2)) ELSE 75.00 END AS monthly_total_spend,
    CASE WHEN abs(round(CASE WHEN regexp_full_match(regexp_replace(r_avg_usage_hours_per_week, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_avg_usage_hours_per_week, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) END, 2)) < 1000 THEN CAST(round(CASE WHEN regexp_full_match(regexp_replace(r_avg_usage_hours_per_week, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_avg_usage_hours_per_week, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) END, 2) AS DECIMAL(5,2)) ELSE 15.00 END AS avg_usage_hours_per_week,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_app_switch_frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 5 END AS app_switch_frequency,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_customer_support_interactions, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 3 END AS customer_support_interactions,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r_satisfaction_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) ELSE 3 END AS satisfaction_score,
    CASE WHEN r_discount_used IS NULL THEN false
         ELSE coalesce(lower(regexp_replace(r_discount_used, '^\s+|\s+$', '', 'g')) IN ('true', 'yes', '1', 't', 'y'), false) END AS discount_used,
    coalesce(r_device_type, 'Mobile') AS device_type,
    coalesce(r_payment_mode, 'UPI') AS payment_mode
  FROM c
)
SELECT DISTINCT * FROM n
