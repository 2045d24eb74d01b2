SELECT s.model_id, s.hazard_ratio, r.* FROM scores AS s JOIN resolved_test AS r USING (applicant_id)
