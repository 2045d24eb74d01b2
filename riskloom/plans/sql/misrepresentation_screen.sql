SELECT applicant_id, actual_outcome, ratio, ratio > 3 AS flagged,
  count_if(ratio > 3) OVER (PARTITION BY actual_outcome) AS flagged_in_outcome,
  count(*) OVER (PARTITION BY actual_outcome) AS outcome_rows
FROM (
  SELECT applicant_id, actual_outcome, stated_monthly_income / documented_monthly_income AS ratio
  FROM current
  WHERE actual_outcome IN ('repaid', 'defaulted') AND documented_monthly_income IS NOT NULL
    AND documented_monthly_income <> 0 AND stated_monthly_income IS NOT NULL
) AS t
