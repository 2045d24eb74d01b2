SELECT st.model_id, st.n, st.k AS rules_approved, st.target AS target_rate,
  lo.hazard_ratio + (st.target * (st.n - 1) - floor(st.target * (st.n - 1))) * (hi.hazard_ratio - lo.hazard_ratio)
    AS threshold
FROM (SELECT model_id, count(*) AS n, sum(rules_approved) AS k, sum(rules_approved) / count(*) AS target
      FROM scored_test GROUP BY model_id) AS st
JOIN (SELECT model_id, hazard_ratio, row_number() OVER (PARTITION BY model_id ORDER BY hazard_ratio) - 1 AS pos
      FROM scored_test) AS lo ON lo.model_id = st.model_id AND lo.pos = floor(st.target * (st.n - 1))
JOIN (SELECT model_id, hazard_ratio, row_number() OVER (PARTITION BY model_id ORDER BY hazard_ratio) - 1 AS pos
      FROM scored_test) AS hi ON hi.model_id = st.model_id AND hi.pos = ceil(st.target * (st.n - 1))
