SELECT t.model_id, t.tree_id, f.applicant_id, 0 AS node_id, 0 AS depth
FROM (SELECT DISTINCT model_id, tree_id FROM risk_model_nodes) AS t CROSS JOIN (SELECT applicant_id FROM feats) AS f
UNION ALL
SELECT w.model_id, w.tree_id, w.applicant_id,
  CASE WHEN v.value IS NULL THEN n.missing_child WHEN v.value < n.threshold THEN n.left_child ELSE n.right_child END,
  w.depth + 1
FROM walk AS w
JOIN risk_model_nodes AS n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
JOIN feats_long AS v ON v.applicant_id = w.applicant_id AND v.feature = n.feature
WHERE n.feature IS NOT NULL
