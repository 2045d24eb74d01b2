SELECT band, actual_outcome, n, n / sum(n) OVER (PARTITION BY band) AS share
FROM (
  SELECT CASE WHEN rule_based_score < 50 THEN 'deny' WHEN rule_based_score < 75 THEN 'review' ELSE 'approve' END AS band,
    actual_outcome, count(*) AS n
  FROM current WHERE actual_outcome IN ('repaid', 'defaulted') AND rule_based_score IS NOT NULL
  GROUP BY 1, 2
) AS t
