SELECT applicant_id,
  CASE WHEN rule_based_decision IN ('denied', 'flagged_for_review') THEN 1 ELSE 0 END AS pred_listed,
  CASE WHEN rule_based_decision = 'approved' THEN 0 ELSE 1 END AS pred_not_approved,
  1.0 - rule_based_score / 100.0 AS rules_risk
FROM current
