SELECT CASE WHEN documented_monthly_income IS NULL THEN 'No Documents Submitted' ELSE 'Documents Submitted' END
    AS document_status,
  count(*) AS n, count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') AS defaults,
  100.0 * count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') / count(*) AS default_rate_pct
FROM current WHERE actual_outcome IN ('repaid', 'defaulted') GROUP BY 1
