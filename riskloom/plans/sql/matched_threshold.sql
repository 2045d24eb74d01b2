SELECT t.model_id, t.n, t.rules_approved, t.target_rate, t.threshold,
  count_if(d.model_approved = 1) AS approved, count_if(d.model_approved = 1) / t.n AS achieved_rate
FROM thresholds AS t JOIN decided AS d USING (model_id)
GROUP BY t.model_id, t.n, t.rules_approved, t.target_rate, t.threshold
