SELECT applicant_id, duration, event,
  CASE WHEN event = 1 THEN duration ELSE -duration END AS signed_duration
FROM (
  SELECT applicant_id,
    CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS event,
    CAST(CASE WHEN actual_outcome = 'defaulted' THEN days_to_default
              WHEN actual_outcome = 'repaid' THEN 180
              WHEN actual_outcome = 'ongoing'
                THEN 30 + cast(concat('0x', substr(md5(concat('censor:42:', cast(applicant_id as varchar))), 1, 8)) as bigint) % 151
         END AS DOUBLE) AS duration
  FROM current
) AS l
