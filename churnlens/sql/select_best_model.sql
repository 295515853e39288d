WITH f AS (SELECT *, roc_auc >= 0.999 AS leakage_suspected FROM model_metrics),
c AS (SELECT count_if(NOT leakage_suspected) AS clean FROM f)
SELECT metric_id, model_version, roc_auc, f1_score, recall, leakage_suspected, clean > 0 AS qualified
FROM f CROSS JOIN c WHERE clean = 0 OR NOT leakage_suspected
ORDER BY roc_auc DESC, f1_score DESC, recall DESC, model_version, metric_id DESC LIMIT 1
