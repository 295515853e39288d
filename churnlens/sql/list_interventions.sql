SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, intervention_id DESC) AS INTEGER) AS position,
         intervention_id, customer_id, offer_type, status, created_at
  FROM retention_interventions WHERE status = 'planned') WHERE position <= 50
