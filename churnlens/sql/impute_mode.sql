WITH dm AS (SELECT device_type AS v FROM training_rows WHERE device_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
pm AS (SELECT payment_mode AS v FROM training_rows WHERE payment_mode IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT customer_id, coalesce(device_type, (SELECT v FROM dm)) AS device_type, coalesce(payment_mode, (SELECT v FROM pm)) AS payment_mode
FROM training_rows
