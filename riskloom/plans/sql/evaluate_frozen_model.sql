, stacked AS (
  SELECT model_id, applicant_id, 'rules' AS system, label, rules_pred_default AS pred,
    1.0 - rule_based_score / 100.0 AS risk, rules_approved AS approved FROM decided
  UNION ALL
  SELECT model_id, applicant_id, 'model', label, model_pred_default, hazard_ratio, model_approved FROM decided
), cm AS (
  SELECT model_id, system,
    count_if(label = 0 AND pred = 0) AS tn, count_if(label = 0 AND pred = 1) AS fp,
    count_if(label = 1 AND pred = 0) AS fn, count_if(label = 1 AND pred = 1) AS tp,
    avg(approved) AS approval_rate
  FROM stacked GROUP BY model_id, system
), auc AS (
  SELECT p.model_id, p.system,
    (count_if(p.risk > q.risk) + 0.5 * count_if(p.risk = q.risk)) / count(*) AS auc
  FROM stacked AS p JOIN stacked AS q ON p.model_id = q.model_id AND p.system = q.system
  WHERE p.label = 1 AND q.label = 0 AND p.risk IS NOT NULL AND q.risk IS NOT NULL
  GROUP BY p.model_id, p.system
)
SELECT cm.model_id, cm.system, tn, fp, fn, tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
  CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr,
  auc.auc, approval_rate
FROM cm LEFT JOIN auc USING (model_id, system)
