SELECT f.*, l.duration, l.event FROM feats AS f JOIN labels AS l USING (applicant_id)
