, known_scores AS (
  SELECT actual_outcome, rule_based_score AS s FROM current
  WHERE actual_outcome IN ('repaid', 'defaulted') AND rule_based_score IS NOT NULL
), stats AS (
  SELECT actual_outcome, count(*) AS n, stddev_samp(s) * pow(count(*), -0.2) AS b, min(s) AS lo, max(s) AS hi
  FROM known_scores GROUP BY actual_outcome HAVING count(*) >= 2 AND stddev_samp(s) > 0
), grid AS (
  SELECT actual_outcome, n, b, CAST(p AS INTEGER) AS point,
    (lo - 3 * b) + p * ((hi + 3 * b) - (lo - 3 * b)) / 199.0 AS x
  FROM stats, range(200) AS r(p)
)
SELECT g.actual_outcome, g.point, g.x,
  sum(exp(-0.5 * ((g.x - s.s) / g.b) * ((g.x - s.s) / g.b)) / sqrt(2 * pi())) / (g.n * g.b) AS density
FROM grid AS g JOIN known_scores AS s USING (actual_outcome)
GROUP BY g.actual_outcome, g.point, g.x, g.n, g.b
