SELECT tn, fp, fn, tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
  CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr
FROM (
  SELECT
    CAST(count_if(label = 0 AND pred = 0) AS DOUBLE) AS tn, CAST(count_if(label = 0 AND pred = 1) AS DOUBLE) AS fp,
    CAST(count_if(label = 1 AND pred = 0) AS DOUBLE) AS fn, CAST(count_if(label = 1 AND pred = 1) AS DOUBLE) AS tp
  FROM (
    SELECT CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS label,
      CASE WHEN rule_based_decision IN ('denied', 'flagged_for_review') THEN 1 ELSE 0 END AS pred
    FROM current WHERE actual_outcome IS DISTINCT FROM 'ongoing'
  ) AS r
) AS c
