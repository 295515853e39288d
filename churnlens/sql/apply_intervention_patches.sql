WITH valid AS (
  SELECT * FROM intervention_patches p
  WHERE intervention_id IN (SELECT intervention_id FROM retention_interventions)
    AND NOT (list_contains(set_fields, 'status') AND (status IS NULL OR status NOT IN ('planned', 'sent', 'accepted', 'ignored', 'retained', 'churned', 'cancelled')))
    AND NOT (list_contains(set_fields, 'offer_type') AND (offer_type IS NULL OR length(offer_type) NOT BETWEEN 1 AND 50))
),
last AS (SELECT intervention_id, max(patched_at) AS t FROM valid GROUP BY intervention_id),
l_offer_type AS (SELECT intervention_id, offer_type AS v FROM (SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY patched_at DESC, patch_id DESC) AS rn
    FROM valid WHERE list_contains(set_fields, 'offer_type')) WHERE rn = 1),
l_status AS (SELECT intervention_id, status AS v FROM (SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY patched_at DESC, patch_id DESC) AS rn
    FROM valid WHERE list_contains(set_fields, 'status')) WHERE rn = 1),
l_notes AS (SELECT intervention_id, notes AS v FROM (SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY patched_at DESC, patch_id DESC) AS rn
    FROM valid WHERE list_contains(set_fields, 'notes')) WHERE rn = 1),
l_outcome_at AS (SELECT intervention_id, outcome_at AS v FROM (SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY patched_at DESC, patch_id DESC) AS rn
    FROM valid WHERE list_contains(set_fields, 'outcome_at')) WHERE rn = 1)
SELECT i.intervention_id, i.customer_id, i.prediction_id,
  CASE WHEN l_offer_type.intervention_id IS NOT NULL THEN l_offer_type.v ELSE i.offer_type END AS offer_type,
  CASE WHEN l_status.intervention_id IS NOT NULL THEN l_status.v ELSE i.status END AS status,
  CASE WHEN l_notes.intervention_id IS NOT NULL THEN l_notes.v ELSE i.notes END AS notes,
  i.created_by, i.created_at, coalesce(last.t, i.updated_at) AS updated_at,
  CASE WHEN l_outcome_at.intervention_id IS NOT NULL THEN l_outcome_at.v ELSE i.outcome_at END AS outcome_at
FROM retention_interventions i
LEFT JOIN last ON i.intervention_id = last.intervention_id
LEFT JOIN l_offer_type ON i.intervention_id = l_offer_type.intervention_id
LEFT JOIN l_status ON i.intervention_id = l_status.intervention_id
LEFT JOIN l_notes ON i.intervention_id = l_notes.intervention_id
LEFT JOIN l_outcome_at ON i.intervention_id = l_outcome_at.intervention_id
