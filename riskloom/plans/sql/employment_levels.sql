SELECT employment_status, count(*) AS n, CAST(count(*) OVER () AS INTEGER) AS levels
FROM current WHERE employment_status IS NOT NULL GROUP BY employment_status
