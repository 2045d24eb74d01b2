SELECT employment_status, count(*) AS n,
  count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') AS defaults,
  100.0 * count_if(actual_outcome IS NOT DISTINCT FROM 'defaulted') / count(*) AS default_rate_pct
FROM current WHERE employment_status IS NOT NULL GROUP BY employment_status
