, folds AS (
  SELECT applicant_id,
    CAST((row_number() OVER (ORDER BY CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END,
          cast(concat('0x', substr(md5(concat('fold:42:', cast(applicant_id as varchar))), 1, 8)) as bigint),
          applicant_id) - 1) % 5 AS INTEGER) AS fold
  FROM current
), rows AS (
  SELECT f.fold, CASE WHEN c.actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS label,
    1.0 - c.rule_based_score / 100.0 AS risk
  FROM current AS c JOIN folds AS f USING (applicant_id)
  WHERE c.actual_outcome IS DISTINCT FROM 'ongoing' AND c.rule_based_score IS NOT NULL
), counts AS (
  SELECT fold, count_if(label = 1) AS p, count_if(label = 0) AS q FROM rows GROUP BY fold
), pairs AS (
  SELECT a.fold, count_if(a.risk > b.risk) + 0.5 * count_if(a.risk = b.risk) AS num
  FROM rows AS a JOIN rows AS b ON a.fold = b.fold WHERE a.label = 1 AND b.label = 0 GROUP BY a.fold
)
SELECT c.fold, c.p, c.q, pr.num / (c.p * c.q) AS auc
FROM counts AS c JOIN pairs AS pr USING (fold) WHERE c.p > 0 AND c.q > 0
