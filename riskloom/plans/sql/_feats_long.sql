SELECT applicant_id,
  unnest(['stated_monthly_income', 'documented_monthly_income', 'loan_amount', 'bank_ending_balance', 'bank_has_overdrafts', 'bank_has_consistent_deposits', 'monthly_withdrawals', 'monthly_deposits', 'num_documents_submitted', 'dti_ratio', 'loan_to_income_ratio', 'balance_to_loan_ratio', 'missing_docs_flag', 'income_discrepancy_ratio', 'employment_status_employed', 'employment_status_self_employed', 'employment_status_unemployed']) AS feature,
  unnest([CAST(stated_monthly_income AS DOUBLE), CAST(documented_monthly_income AS DOUBLE), CAST(loan_amount AS DOUBLE), CAST(bank_ending_balance AS DOUBLE), CAST(bank_has_overdrafts AS DOUBLE), CAST(bank_has_consistent_deposits AS DOUBLE), CAST(monthly_withdrawals AS DOUBLE), CAST(monthly_deposits AS DOUBLE), CAST(num_documents_submitted AS DOUBLE), CAST(dti_ratio AS DOUBLE), CAST(loan_to_income_ratio AS DOUBLE), CAST(balance_to_loan_ratio AS DOUBLE), CAST(missing_docs_flag AS DOUBLE), CAST(income_discrepancy_ratio AS DOUBLE), CAST(employment_status_employed AS DOUBLE), CAST(employment_status_self_employed AS DOUBLE), CAST(employment_status_unemployed AS DOUBLE)]) AS value
FROM feats
