"""Rule-based predictions and volume-matched model decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import order_statistics


def pred_listed(decision: Column) -> Column:
    """1 if denied or flagged for review, else 0 (NULL gives 0)."""
    return F.coalesce(decision.isin("denied", "flagged_for_review"), F.lit(False)).cast("int")


def pred_not_approved(decision: Column) -> Column:
    """1 unless approved (NULL gives 1)."""
    return (~decision.eqNullSafe("approved")).cast("int")


def rules_approved(decision: Column) -> Column:
    return decision.eqNullSafe("approved").cast("int")


def rules_risk(score: Column) -> Column:
    """Rule risk 1 - score / 100; higher is riskier."""
    return F.lit(1.0) - score / 100.0


def baseline_predictions(current: DataFrame) -> DataFrame:
    d = F.col("rule_based_decision")
    return current.select("applicant_id", pred_listed(d).alias("pred_listed"),
                          pred_not_approved(d).alias("pred_not_approved"),
                          rules_risk(F.col("rule_based_score")).alias("rules_risk"))


def matched_threshold(scored: DataFrame, by: str = "model_id", risk: str = "hazard_ratio",
                      approved: str = "rules_approved") -> DataFrame:
    """Per model, the risk threshold approving the rules' share of rows.

    target_rate = k / n; the threshold is the linearly interpolated quantile
    of risk at position target_rate (n - 1), found as two exact order
    statistics (no sort of all rows in one task).  Rows with risk <= the
    threshold are approved.  Returns ``model_id, n, rules_approved,
    target_rate, threshold, approved, achieved_rate``.
    """
    stats = scored.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                   F.sum(F.col(approved)).cast("bigint").alias("rules_approved"))
    stats = stats.filter(F.col("n") > 0).withColumn(
        "target_rate", F.col("rules_approved") / F.col("n").cast("double"))
    pos = F.col("target_rate") * (F.col("n") - 1)
    stats = stats.withColumn("_pos", pos).withColumn("_lo", F.floor(pos).cast("bigint")) \
        .withColumn("_hi", F.ceil(pos).cast("bigint"))
    wanted = stats.select(by, F.explode(F.array("_lo", "_hi")).alias("position")).distinct()
    counts = scored.groupBy(by, risk).agg(F.count(F.lit(1)).alias("_cnt"))
    picked = order_statistics(counts, [by], risk, "_cnt", wanted)
    lo = picked.select(by, F.col("position").alias("_lo"), F.col(risk).alias("_x_lo"))
    hi = picked.select(by, F.col("position").alias("_hi"), F.col(risk).alias("_x_hi"))
    thr = (F.col("_x_lo") + (F.col("_pos") - F.col("_lo")) * (F.col("_x_hi") - F.col("_x_lo")))
    thresholds = stats.join(lo, [by, "_lo"]).join(hi, [by, "_hi"]).select(
        by, "n", "rules_approved", "target_rate", thr.alias("threshold"))
    achieved = (scored.join(F.broadcast(thresholds.select(by, "threshold")), by)
                .groupBy(by).agg(F.count_if(F.col(risk) <= F.col("threshold")).alias("approved")))
    return thresholds.join(achieved, by).select(
        by, "n", "rules_approved", "target_rate", "threshold", "approved",
        (F.col("approved") / F.col("n").cast("double")).alias("achieved_rate"))
