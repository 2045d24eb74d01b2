SELECT c.applicant_id, c.employment_status,
  CAST(CASE WHEN c.actual_outcome = 'defaulted' THEN c.days_to_default
            WHEN c.actual_outcome = 'repaid' THEN h.horizon
            WHEN floor(h.horizon) > 0
              THEN 1 + cast(concat('0x', substr(md5(concat('eda:42:', cast(c.applicant_id as varchar))), 1, 8)) as bigint)
                       % CAST(floor(h.horizon) AS BIGINT)
       END AS DOUBLE) AS duration,
  CASE WHEN c.actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS event
FROM current AS c
CROSS JOIN (SELECT coalesce(max(days_to_default), 1095.0) AS horizon FROM current) AS h
