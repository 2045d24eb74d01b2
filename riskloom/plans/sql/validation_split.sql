SELECT applicant_id, CASE WHEN rk <= quota THEN 'validation' ELSE 'fit' END AS role
FROM (
  SELECT applicant_id,
    row_number() OVER (ORDER BY cast(concat('0x', substr(md5(concat('valid:42:', cast(applicant_id as varchar))), 1, 8)) as bigint),
                                applicant_id) AS rk,
    CAST(ceil(0.2 * count(*) OVER ()) AS BIGINT) AS quota
  FROM split WHERE split = 'train'
) AS t
UNION ALL
SELECT applicant_id, 'test' AS role FROM split WHERE split = 'test'
