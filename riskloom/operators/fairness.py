"""Fairness tables: approval and error rates of rules and model per group,
under one global threshold per model, and the gaps between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import safe_rate
from riskloom.operators.metrics import confusion_aggs

RATE_COLUMNS = ["n", "default_rate", "rules_approval_rate", "model_approval_rate",
                "rules_fpr", "rules_fnr", "model_fpr", "model_fnr"]
COUNT_COLUMNS = ["rules_tn", "rules_fp", "rules_fn", "rules_tp",
                 "model_tn", "model_fp", "model_fn", "model_tp"]


def fairness_table(decided: DataFrame, group: str, by: str = "model_id") -> DataFrame:
    """Per model and group: n, default rate, both approval rates, both FPR and FNR
    (0.0 on a zero denominator) and the eight confusion counts.

    ``decided`` holds ``label, rules_pred_default, model_pred_default,
    rules_approved, model_approved`` per (model, applicant).  Rows with a
    NULL group were counted by the threshold but form no row here.  All
    eight counts come from one partial and final hash aggregate.
    """
    label = F.col("label")
    agg = (decided.filter(F.col(group).isNotNull()).groupBy(by, group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(label.cast("double")).alias("default_rate"),
        F.avg(F.col("rules_approved").cast("double")).alias("rules_approval_rate"),
        F.avg(F.col("model_approved").cast("double")).alias("model_approval_rate"),
        *confusion_aggs(label, F.col("rules_pred_default"), "rules_"),
        *confusion_aggs(label, F.col("model_pred_default"), "model_")))
    rates = {}
    for system in ("rules", "model"):
        tn, fp, fn, tp = (F.col(f"{system}_{c}") for c in ("tn", "fp", "fn", "tp"))
        rates[f"{system}_fpr"] = safe_rate(fp, fp + tn)
        rates[f"{system}_fnr"] = safe_rate(fn, fn + tp)
    return agg.select(by, group, "n", "default_rate", "rules_approval_rate", "model_approval_rate",
                      *[c.alias(n) for n, c in rates.items()], *COUNT_COLUMNS)


def pair_gaps(table: DataFrame, group: str, metrics: dict[str, str], by: str = "model_id") -> DataFrame:
    """For each model and ordered pair of distinct groups, metric(a) - metric(b).

    The table has one row per (model, group), so the self-join is small.
    """
    a = table.select(by, F.col(group).alias("group_a"), *[F.col(m).alias(f"_a_{m}") for m in metrics.values()])
    b = table.select(by, F.col(group).alias("group_b"), *[F.col(m).alias(f"_b_{m}") for m in metrics.values()])
    pairs = a.join(b, by).filter(F.col("group_a") != F.col("group_b"))
    return pairs.select(by, "group_a", "group_b",
                        *[(F.col(f"_a_{m}") - F.col(f"_b_{m}")).alias(name) for name, m in metrics.items()])


def excluded_groups(table: DataFrame, group: str = "employment_status", by: str = "model_id") -> DataFrame:
    """Groups the rules never approve, with their FPR, default rate and model approval rate."""
    return table.filter(F.col("rules_approval_rate") == 0).select(
        by, group, "n", "rules_fpr", "default_rate", "model_approval_rate")
