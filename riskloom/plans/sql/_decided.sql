SELECT s.*, t.threshold,
  CASE WHEN s.hazard_ratio <= t.threshold THEN 1 ELSE 0 END AS model_approved,
  1 - s.rules_approved AS rules_pred_default,
  CASE WHEN s.hazard_ratio <= t.threshold THEN 0 ELSE 1 END AS model_pred_default
FROM scored_test AS s JOIN thresholds AS t USING (model_id)
