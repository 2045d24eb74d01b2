-- Margins are rounded to 10 decimals: an unordered sum would otherwise split exact ties.
SELECT w.model_id, w.applicant_id, round(m.base_score + sum(n.leaf_value), 10) AS margin,
  exp(round(m.base_score + sum(n.leaf_value), 10)) AS hazard_ratio
FROM walk AS w
JOIN risk_model_nodes AS n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
JOIN risk_models AS m ON m.model_id = w.model_id
WHERE n.feature IS NULL
GROUP BY w.model_id, w.applicant_id, m.base_score
