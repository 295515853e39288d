WITH b AS (
  SELECT customer_id,
    CAST(CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
         THEN ((CAST(regexp_replace(customer_id, '\s', '', 'g') AS HUGEINT) % 100) + 100) % 100
         ELSE CAST(('0x' || md5(customer_id))::UHUGEINT % 100 AS HUGEINT) END AS INTEGER) AS bucket
  FROM subscribers)
SELECT customer_id, bucket, CASE WHEN bucket < 20 THEN 'v2.0.0-lr' ELSE 'v1.3.0' END AS model_version FROM b
