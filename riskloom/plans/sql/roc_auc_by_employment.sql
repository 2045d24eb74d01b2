, stacked AS (
  SELECT model_id, employment_status, 'rules' AS system, label, 1.0 - rule_based_score / 100.0 AS risk
  FROM scored_test WHERE employment_status IS NOT NULL
  UNION ALL
  SELECT model_id, employment_status, 'model', label, hazard_ratio FROM scored_test WHERE employment_status IS NOT NULL
), counts AS (
  SELECT model_id, employment_status, system, count_if(label = 1) AS p, count_if(label = 0) AS q
  FROM stacked WHERE risk IS NOT NULL GROUP BY 1, 2, 3
), pairs AS (
  SELECT a.model_id, a.employment_status, a.system,
    count_if(a.risk > b.risk) + 0.5 * count_if(a.risk = b.risk) AS num
  FROM stacked AS a JOIN stacked AS b
    ON a.model_id = b.model_id AND a.employment_status = b.employment_status AND a.system = b.system
  WHERE a.label = 1 AND b.label = 0 AND a.risk IS NOT NULL AND b.risk IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT c.model_id, c.employment_status, c.system, c.p, c.q,
  CASE WHEN c.p > 0 AND c.q > 0 THEN coalesce(pr.num, 0) / (c.p * c.q) END AS auc
FROM counts AS c LEFT JOIN pairs AS pr USING (model_id, employment_status, system)
