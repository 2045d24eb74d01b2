SELECT state_code, CAST(date_trunc('month', applied_at) AS DATE) AS month, count(*) AS n,
  count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') AS defaults, count_if(actual_outcome IS NOT DISTINCT FROM 'ongoing') AS ongoing,
  100.0 * count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') / count(*) AS default_rate_pct
FROM current WHERE state_code IS NOT NULL GROUP BY 1, 2
