SELECT c.applicant_id, c.employment_status, c.state_code, c.documented_monthly_income, c.rule_based_score,
  CASE WHEN c.actual_outcome = 'defaulted' THEN 1 ELSE 0 END AS label,
  CASE WHEN c.rule_based_decision = 'approved' THEN 1 ELSE 0 END AS rules_approved
FROM current AS c JOIN split AS s USING (applicant_id)
WHERE s.split = 'test' AND c.actual_outcome IS DISTINCT FROM 'ongoing'
