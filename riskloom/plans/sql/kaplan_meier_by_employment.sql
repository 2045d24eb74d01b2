, eda AS (
  SELECT c.employment_status,
    CAST(CASE WHEN c.actual_outcome = 'defaulted' THEN c.days_to_default
              WHEN c.actual_outcome = 'repaid' THEN h.horizon
              WHEN floor(h.horizon) > 0
                THEN 1 + cast(concat('0x', substr(md5(concat('eda:42:', cast(c.applicant_id as varchar))), 1, 8)) as bigint)
                         % CAST(floor(h.horizon) AS BIGINT)
         END AS DOUBLE) AS duration,
    CASE WHEN c.actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS event
  FROM current AS c CROSS JOIN (SELECT coalesce(max(days_to_default), 1095.0) AS horizon FROM current) AS h
), rows AS (
  SELECT * FROM eda WHERE duration IS NOT NULL AND employment_status IS NOT NULL
), times AS (
  SELECT DISTINCT employment_status, duration AS time FROM rows
  UNION SELECT DISTINCT employment_status, 0.0 AS time FROM rows
), per_time AS (
  SELECT t.employment_status, t.time,
    (SELECT count(*) FROM rows AS r WHERE r.employment_status = t.employment_status AND r.duration >= t.time) AS at_risk,
    (SELECT count(*) FROM rows AS r WHERE r.employment_status = t.employment_status AND r.duration = t.time
       AND r.event = 1) AS events,
    (SELECT count(*) FROM rows AS r WHERE r.employment_status = t.employment_status AND r.duration = t.time
       AND r.event = 0) AS censored
  FROM times AS t
)
SELECT employment_status, time, at_risk, events, censored,
  product(1.0 - events / at_risk) OVER (PARTITION BY employment_status ORDER BY time
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM per_time
