WITH dm AS (SELECT device_type AS v FROM training_rows WHERE device_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
pm AS (SELECT payment_mode AS v FROM training_rows WHERE payment_mode IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
f AS (SELECT customer_id, coalesce(device_type, (SELECT v FROM dm)) AS d, coalesce(payment_mode, (SELECT v FROM pm)) AS p
      FROM training_rows),
lv AS (SELECT list_slice(list_sort(list(DISTINCT d)), 2, 100000) AS dl, list_slice(list_sort(list(DISTINCT p)), 2, 100000) AS pl FROM f)
SELECT customer_id, dl AS device_levels, list_transform(dl, lambda x: CASE WHEN x = d THEN 1.0 ELSE 0.0 END) AS device_vector,
  pl AS payment_levels, list_transform(pl, lambda x: CASE WHEN x = p THEN 1.0 ELSE 0.0 END) AS payment_vector
FROM f CROSS JOIN lv
