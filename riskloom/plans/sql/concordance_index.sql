, rows AS (
  SELECT s.model_id, s.hazard_ratio AS risk, l.duration, l.event
  FROM scores AS s JOIN split AS p USING (applicant_id) JOIN labels AS l USING (applicant_id)
  WHERE p.split = 'test' AND l.duration IS NOT NULL
), pairs AS (
  SELECT i.model_id, count(*) AS pairs, count_if(i.risk > j.risk) AS concordant, count_if(i.risk = j.risk) AS tied
  FROM rows AS i JOIN rows AS j ON i.model_id = j.model_id
  WHERE i.event = 1 AND (j.duration > i.duration OR (j.duration = i.duration AND j.event = 0))
  GROUP BY i.model_id
)
SELECT m.model_id, coalesce(pairs, 0) AS pairs, coalesce(concordant, 0) AS concordant, coalesce(tied, 0) AS tied,
  CASE WHEN pairs > 0 THEN (concordant + tied / 2.0) / pairs END AS c_index
FROM (SELECT DISTINCT model_id FROM rows) AS m LEFT JOIN pairs USING (model_id)
