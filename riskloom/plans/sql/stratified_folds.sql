SELECT applicant_id, defaulted,
  CAST((row_number() OVER (ORDER BY defaulted,
        cast(concat('0x', substr(md5(concat('fold:42:', cast(applicant_id as varchar))), 1, 8)) as bigint),
        applicant_id) - 1) % 5 AS INTEGER) AS fold
FROM (SELECT applicant_id, CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS defaulted FROM current) AS t
