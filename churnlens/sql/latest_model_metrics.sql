SELECT metric_id, model_version, accuracy, precision, recall, f1_score, roc_auc,
  confusion_matrix.tp AS tp, confusion_matrix.fp AS fp, confusion_matrix.tn AS tn, confusion_matrix.fn AS fn,
  feature_importance, evaluated_at
FROM model_metrics ORDER BY evaluated_at DESC, metric_id DESC LIMIT 1
