SELECT r.applicant_id, r.defaulted,
  CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT applicant_id, defaulted,
    row_number() OVER (PARTITION BY defaulted ORDER BY h, applicant_id) AS rk
  FROM (
    SELECT applicant_id, CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS defaulted,
      cast(concat('0x', substr(md5(concat('split:42:', cast(applicant_id as varchar))), 1, 8)) as bigint) AS h
    FROM current
  ) AS s
) AS r
JOIN (
  SELECT defaulted,
    base + CASE WHEN row_number() OVER (ORDER BY rem DESC, defaulted DESC) <= leftover THEN 1 ELSE 0 END AS quota
  FROM (
    SELECT defaulted, base, rem, t - sum(base) OVER () AS leftover
    FROM (
      SELECT defaulted, (t * ns) // n AS base, (t * ns) % n AS rem, t
      FROM (
        SELECT defaulted, count(*) AS ns, sum(count(*)) OVER () AS n,
          CAST(ceil(0.2 * sum(count(*)) OVER ()) AS BIGINT) AS t
        FROM (SELECT CASE WHEN actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS defaulted FROM current) AS d
        GROUP BY defaulted
      ) AS a
    ) AS b
  ) AS c
) AS q ON r.defaulted = q.defaulted
