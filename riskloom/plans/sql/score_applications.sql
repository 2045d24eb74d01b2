SELECT model_id, applicant_id, margin, hazard_ratio FROM scores
