, grouped AS (SELECT employment_status AS grp, * FROM decided), ft AS (
  SELECT model_id, grp, count(*) AS n, avg(label) AS default_rate,
    avg(rules_approved) AS rules_approval_rate, avg(model_approved) AS model_approval_rate,
    count_if(label = 0 AND rules_pred_default = 0) AS rules_tn, count_if(label = 0 AND rules_pred_default = 1) AS rules_fp,
    count_if(label = 1 AND rules_pred_default = 0) AS rules_fn, count_if(label = 1 AND rules_pred_default = 1) AS rules_tp,
    count_if(label = 0 AND model_pred_default = 0) AS model_tn, count_if(label = 0 AND model_pred_default = 1) AS model_fp,
    count_if(label = 1 AND model_pred_default = 0) AS model_fn, count_if(label = 1 AND model_pred_default = 1) AS model_tp
  FROM grouped WHERE grp IS NOT NULL GROUP BY model_id, grp
), fair AS (
  SELECT model_id, grp AS employment_status, n, default_rate, rules_approval_rate, model_approval_rate,
    CASE WHEN rules_fp + rules_tn = 0 THEN 0.0 ELSE rules_fp / (rules_fp + rules_tn) END AS rules_fpr,
    CASE WHEN rules_fn + rules_tp = 0 THEN 0.0 ELSE rules_fn / (rules_fn + rules_tp) END AS rules_fnr,
    CASE WHEN model_fp + model_tn = 0 THEN 0.0 ELSE model_fp / (model_fp + model_tn) END AS model_fpr,
    CASE WHEN model_fn + model_tp = 0 THEN 0.0 ELSE model_fn / (model_fn + model_tp) END AS model_fnr,
    rules_tn, rules_fp, rules_fn, rules_tp, model_tn, model_fp, model_fn, model_tp
  FROM ft
)
SELECT a.model_id, a.employment_status AS group_a, b.employment_status AS group_b,
  a.rules_fpr - b.rules_fpr AS rules_fpr_gap, a.rules_fnr - b.rules_fnr AS rules_fnr_gap,
  a.model_fpr - b.model_fpr AS model_fpr_gap, a.model_fnr - b.model_fnr AS model_fnr_gap
FROM fair AS a JOIN fair AS b ON a.model_id = b.model_id AND a.employment_status <> b.employment_status
