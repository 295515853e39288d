WITH o AS (SELECT customer_id, count(*) AS occurrences FROM training_rows WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT customer_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM training_rows WHERE customer_id IS NOT NULL) GROUP BY 1)
SELECT o.customer_id, o.occurrences::BIGINT AS occurrences, d.distinct_rows::BIGINT AS distinct_rows FROM o JOIN d USING (customer_id)
