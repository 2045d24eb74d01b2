-- NaN is tested through its text form: some NaN bit patterns escape isnan().
SELECT applicant_id,
  CASE WHEN lower(CAST(stated_monthly_income AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE stated_monthly_income END AS stated_monthly_income,
  CASE WHEN lower(CAST(documented_monthly_income AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE documented_monthly_income END AS documented_monthly_income,
  CASE WHEN lower(CAST(loan_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE loan_amount END AS loan_amount,
  CASE WHEN lower(CAST(bank_ending_balance AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE bank_ending_balance END AS bank_ending_balance,
  bank_has_overdrafts,
  bank_has_consistent_deposits,
  CASE WHEN lower(CAST(monthly_withdrawals AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE monthly_withdrawals END AS monthly_withdrawals,
  CASE WHEN lower(CAST(monthly_deposits AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE monthly_deposits END AS monthly_deposits,
  num_documents_submitted,
  CASE WHEN translate(lower(regexp_replace(employment_status, '^\s+|\s+$', '', 'g')), '- ', '__')
            IN ('employed', 'self_employed', 'unemployed')
       THEN translate(lower(regexp_replace(employment_status, '^\s+|\s+$', '', 'g')), '- ', '__') END
    AS employment_status,
  CASE WHEN lower(CAST(rule_based_score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE rule_based_score END AS rule_based_score,
  CASE WHEN lower(regexp_replace(rule_based_decision, '^\s+|\s+$', '', 'g'))
            IN ('approved', 'flagged_for_review', 'denied')
       THEN lower(regexp_replace(rule_based_decision, '^\s+|\s+$', '', 'g')) END AS rule_based_decision,
  CASE WHEN lower(regexp_replace(actual_outcome, '^\s+|\s+$', '', 'g')) IN ('repaid', 'defaulted', 'ongoing')
       THEN lower(regexp_replace(actual_outcome, '^\s+|\s+$', '', 'g')) END AS actual_outcome,
  CASE WHEN lower(CAST(days_to_default AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE days_to_default END AS days_to_default,
  CASE WHEN regexp_full_match(upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')), 'S(0[1-9]|[1-4][0-9]|50)')
       THEN upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')) END AS state_code,
  applied_at,
  received_at,
  applicant_note
FROM (
  SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY received_at DESC) AS _rn
  FROM loan_applications
) AS t
WHERE _rn = 1
