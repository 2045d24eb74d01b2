SELECT applicant_id,
  CASE actual_outcome WHEN 'repaid' THEN 'Repaid' WHEN 'defaulted' THEN 'Defaulted' WHEN 'ongoing' THEN 'Ongoing' END
    AS outcome_label,
  CASE employment_status WHEN 'employed' THEN 'Employed' WHEN 'self_employed' THEN 'Self Employed'
    WHEN 'unemployed' THEN 'Unemployed' END AS employment_label,
  CASE WHEN documented_monthly_income IS NULL THEN 'No Documents Submitted' ELSE 'Documents Submitted' END
    AS document_status
FROM current
