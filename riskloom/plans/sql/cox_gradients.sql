, rows AS (
  SELECT s.model_id, s.applicant_id, s.margin, exp(s.margin) AS w, l.duration, l.event
  FROM scores AS s JOIN split AS p USING (applicant_id) JOIN labels AS l USING (applicant_id)
  WHERE p.split = 'train' AND l.duration IS NOT NULL
), per_time AS (
  SELECT model_id, duration, sum(w) AS ws, count_if(event = 1) AS d FROM rows GROUP BY model_id, duration
), risk AS (
  SELECT model_id, duration, d,
    sum(ws) OVER (PARTITION BY model_id ORDER BY duration DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM per_time
), ab AS (
  SELECT model_id, duration, r,
    sum(d / r) OVER (PARTITION BY model_id ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    sum(d / (r * r)) OVER (PARTITION BY model_id ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM risk
)
SELECT x.model_id, x.applicant_id, x.w * ab.a - x.event AS gradient, x.w * ab.a - x.w * x.w * ab.b AS hessian,
  avg(CASE WHEN x.event = 1 THEN ln(ab.r) - x.margin END) OVER (PARTITION BY x.model_id) AS loss
FROM rows AS x JOIN ab USING (model_id, duration)
