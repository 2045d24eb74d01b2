SELECT model_id, applicant_id, employment_status, state_code, label, hazard_ratio, rules_approved, model_approved,
  rules_pred_default, model_pred_default
FROM decided
