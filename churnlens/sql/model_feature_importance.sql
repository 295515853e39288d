SELECT metric_id, model_version, rank, feature, importance FROM (
  SELECT metric_id, model_version, feature, importance,
         CAST(row_number() OVER (PARTITION BY metric_id ORDER BY importance DESC, feature) AS INTEGER) AS rank
  FROM (SELECT metric_id, model_version, unnest(map_keys(feature_importance)) AS feature,
               unnest(map_values(feature_importance)) AS importance FROM model_metrics)) WHERE rank <= 15
