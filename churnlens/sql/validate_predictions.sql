WITH d AS (
  SELECT DISTINCT prediction_id, churn_probability, risk_category, will_cancel, recommendation_type,
         coalesce(cardinality(explainability_json) > 0, false) AS has_explanation
  FROM churn_predictions
), c AS (
  SELECT *, coalesce(churn_probability BETWEEN 0 AND 100, false) AS probability_valid,
         coalesce(risk_category IN ('Low', 'Medium', 'High'), false) AS band_valid,
         CASE WHEN coalesce(churn_probability BETWEEN 0 AND 100, false) THEN CASE WHEN churn_probability >= 70 THEN 'High' WHEN churn_probability >= 30 THEN 'Medium' WHEN churn_probability IS NOT NULL THEN 'Low' END END AS computed
  FROM d
), e AS (
  SELECT *, coalesce(band_valid AND risk_category = computed, false) AS band_consistent,
         coalesce(computed IS NOT NULL AND will_cancel = CAST(CASE WHEN computed IN ('High','Medium') THEN 1 WHEN computed = 'Low' THEN 0 END AS INTEGER), false) AS flag_consistent,
         coalesce(length(trim(recommendation_type)) > 0, false) AS offer_present
  FROM c
)
SELECT prediction_id, probability_valid, band_valid, band_consistent, flag_consistent, offer_present, has_explanation,
  probability_valid AND band_valid AND band_consistent AND flag_consistent AND offer_present AS is_valid
FROM e
