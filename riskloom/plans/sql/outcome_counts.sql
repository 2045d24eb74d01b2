SELECT actual_outcome, count(*) AS n FROM current WHERE actual_outcome IS NOT NULL GROUP BY actual_outcome
