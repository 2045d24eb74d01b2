, ratios AS (
  SELECT actual_outcome, stated_monthly_income / documented_monthly_income AS ratio
  FROM current
  WHERE actual_outcome IN ('repaid', 'defaulted') AND documented_monthly_income IS NOT NULL
    AND documented_monthly_income <> 0 AND stated_monthly_income IS NOT NULL
), quartiles AS (
  SELECT actual_outcome, count(*) AS n,
    quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.5) AS median, quantile_cont(ratio, 0.75) AS q3
  FROM ratios GROUP BY actual_outcome
), whiskers AS (
  SELECT q.actual_outcome,
    min(r.ratio) FILTER (WHERE r.ratio >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(r.ratio) FILTER (WHERE r.ratio <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM ratios AS r JOIN quartiles AS q USING (actual_outcome) GROUP BY q.actual_outcome
)
SELECT q.actual_outcome, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
  (SELECT count(*) FROM ratios AS r WHERE r.actual_outcome = q.actual_outcome
     AND (r.ratio < w.whisker_low OR r.ratio > w.whisker_high)) AS outliers
FROM quartiles AS q JOIN whiskers AS w USING (actual_outcome)
