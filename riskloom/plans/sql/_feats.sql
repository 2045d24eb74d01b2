SELECT applicant_id,
  stated_monthly_income,
  documented_monthly_income,
  loan_amount,
  bank_ending_balance,
  CAST(bank_has_overdrafts AS INTEGER) AS bank_has_overdrafts,
  CAST(bank_has_consistent_deposits AS INTEGER) AS bank_has_consistent_deposits,
  monthly_withdrawals,
  monthly_deposits,
  num_documents_submitted,
  CASE WHEN monthly_withdrawals IS NULL OR monthly_deposits IS NULL THEN NULL
       WHEN monthly_deposits = 0 THEN CASE WHEN monthly_withdrawals > 0 THEN CAST('inf' AS DOUBLE)
                                           WHEN monthly_withdrawals < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE monthly_withdrawals / monthly_deposits END AS dti_ratio,
  CASE WHEN loan_amount IS NULL OR stated_monthly_income IS NULL THEN NULL
       WHEN stated_monthly_income = 0 THEN CASE WHEN loan_amount > 0 THEN CAST('inf' AS DOUBLE)
                                                WHEN loan_amount < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE loan_amount / stated_monthly_income END AS loan_to_income_ratio,
  CASE WHEN bank_ending_balance IS NULL OR loan_amount IS NULL THEN NULL
       WHEN loan_amount = 0 THEN CASE WHEN bank_ending_balance > 0 THEN CAST('inf' AS DOUBLE)
                                      WHEN bank_ending_balance < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE bank_ending_balance / loan_amount END AS balance_to_loan_ratio,
  CASE WHEN documented_monthly_income IS NULL THEN 1 ELSE 0 END AS missing_docs_flag,
  CASE WHEN documented_monthly_income IS NULL OR documented_monthly_income = 0 THEN NULL
       WHEN stated_monthly_income / documented_monthly_income BETWEEN 0.85 AND 1.10 THEN 1.0
       ELSE stated_monthly_income / documented_monthly_income END AS income_discrepancy_ratio,
  CASE WHEN employment_status = 'employed' THEN 1 ELSE 0 END AS employment_status_employed,
  CASE WHEN employment_status = 'self_employed' THEN 1 ELSE 0 END AS employment_status_self_employed,
  CASE WHEN employment_status = 'unemployed' THEN 1 ELSE 0 END AS employment_status_unemployed
FROM current
