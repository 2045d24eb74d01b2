, stacked AS (
  SELECT model_id, 'rules' AS system, label, rules_pred_default AS pred, 1.0 - rule_based_score / 100.0 AS risk FROM decided
  UNION ALL
  SELECT model_id, 'model', label, model_pred_default, hazard_ratio FROM decided
), tp AS (
  SELECT model_id, count_if(system = 'model' AND label = 1 AND pred = 1) - count_if(system = 'rules' AND label = 1 AND pred = 1)
    AS net FROM stacked GROUP BY model_id
), auc AS (
  SELECT p.model_id, p.system, (count_if(p.risk > q.risk) + 0.5 * count_if(p.risk = q.risk)) / count(*) AS auc
  FROM stacked AS p JOIN stacked AS q ON p.model_id = q.model_id AND p.system = q.system
  WHERE p.label = 1 AND q.label = 0 AND p.risk IS NOT NULL AND q.risk IS NOT NULL GROUP BY 1, 2
)
SELECT tp.model_id, tp.net AS net_defaults_caught, m.auc AS model_auc, r.auc AS rules_auc, m.auc > r.auc AS model_auc_higher
FROM tp LEFT JOIN auc AS m ON m.model_id = tp.model_id AND m.system = 'model'
LEFT JOIN auc AS r ON r.model_id = tp.model_id AND r.system = 'rules'
