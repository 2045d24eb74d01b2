"""Jobs that judge the frozen risk models against the rule-based decision:
scores, the volume-matched threshold and decisions, head-to-head metrics,
AUCs, the concordance index, Cox gradients and cross-validated rule AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_default
from riskloom.operators import decisions, metrics, splits, survival
from riskloom.plans.context import LoanData


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and hazard ratio of every current application under every frozen model."""
    return LoanData(spark, data_dir, cut=True).scores


def matched_threshold_for(data: LoanData) -> DataFrame:
    return decisions.matched_threshold(data.resolved_test_scored)


def matched_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the hazard threshold approving the rules' share of resolved test rows."""
    return matched_threshold_for(LoanData(spark, data_dir, cut=True))


def decided_rows(data: LoanData) -> DataFrame:
    """Resolved test rows per model with both systems' decisions."""
    thr = matched_threshold_for(data).select("model_id", "threshold")
    # One threshold row per model: broadcast.
    rows = data.resolved_test_scored.join(F.broadcast(thr), "model_id")
    model_ok = (F.col("hazard_ratio") <= F.col("threshold")).cast("int")
    return rows.select(
        "model_id", "applicant_id", "employment_status", "state_code", "documented_monthly_income",
        "rule_based_score", "label", "hazard_ratio", "rules_approved", model_ok.alias("model_approved"),
        (1 - F.col("rules_approved")).alias("rules_pred_default"),
        (1 - model_ok).alias("model_pred_default"))


def matched_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve or deny each resolved test application per model, beside the rules."""
    return decided_rows(LoanData(spark, data_dir, cut=True)).select(
        "model_id", "applicant_id", "employment_status", "state_code", "label", "hazard_ratio",
        "rules_approved", "model_approved", "rules_pred_default", "model_pred_default")


def _system_rows(decided: DataFrame) -> DataFrame:
    """Stack both systems as (model_id, system, label, pred, risk, approved)."""
    systems = F.array(
        F.struct(F.lit("rules").alias("system"), F.col("rules_pred_default").alias("pred"),
                 decisions.rules_risk(F.col("rule_based_score")).alias("risk"),
                 F.col("rules_approved").alias("approved")),
        F.struct(F.lit("model").alias("system"), F.col("model_pred_default").alias("pred"),
                 F.col("hazard_ratio").alias("risk"), F.col("model_approved").alias("approved")))
    return decided.select("model_id", "label", F.inline(systems))


def evaluate_frozen_model_for(data: LoanData) -> DataFrame:
    stacked = _system_rows(decided_rows(data))
    by = ["model_id", "system"]
    report = stacked.groupBy(*by).agg(
        *metrics.confusion_aggs(F.col("label"), F.col("pred")),
        F.avg(F.col("approved").cast("double")).alias("approval_rate"))
    rates = metrics.rate_columns()
    report = report.select(*by, "tn", "fp", "fn", "tp", *[c.alias(n) for n, c in rates.items()],
                           "approval_rate")
    auc = metrics.roc_auc(stacked, "label", "risk", by).select(*by, "auc")
    return report.join(auc, by, "left").select(
        *by, "tn", "fp", "fn", "tp", "precision", "recall", "f1", "fpr", "fnr", "auc", "approval_rate")


def evaluate_frozen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, rates, AUC and approval rate of rules and model per frozen model."""
    return evaluate_frozen_model_for(LoanData(spark, data_dir, cut=True))


def model_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net defaults caught by each model versus the rules, and whether its AUC is higher."""
    ev = evaluate_frozen_model_for(LoanData(spark, data_dir, cut=True))
    wide = ev.groupBy("model_id").agg(
        F.max(F.when(F.col("system") == "model", F.col("tp"))).alias("_mtp"),
        F.max(F.when(F.col("system") == "rules", F.col("tp"))).alias("_rtp"),
        F.max(F.when(F.col("system") == "model", F.col("auc"))).alias("model_auc"),
        F.max(F.when(F.col("system") == "rules", F.col("auc"))).alias("rules_auc"))
    return wide.select("model_id", (F.col("_mtp") - F.col("_rtp")).cast("bigint").alias("net_defaults_caught"),
                       "model_auc", "rules_auc", (F.col("model_auc") > F.col("rules_auc")).alias("model_auc_higher"))


def roc_auc_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of rule risk and of each model's hazard ratio per employment group."""
    data = LoanData(spark, data_dir, cut=True)
    rows = data.resolved_test_scored.filter(F.col("employment_status").isNotNull())
    systems = F.array(
        F.struct(F.lit("rules").alias("system"), decisions.rules_risk(F.col("rule_based_score")).alias("risk")),
        F.struct(F.lit("model").alias("system"), F.col("hazard_ratio").alias("risk")))
    stacked = rows.select("model_id", "employment_status", "label", F.inline(systems))
    return metrics.roc_auc(stacked, "label", "risk", ["model_id", "employment_status", "system"])


def rules_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-score AUC on the resolved rows of each of five stratified folds."""
    data = LoanData(spark, data_dir, cut=True, columns=["applicant_id", "actual_outcome", "rule_based_score"])
    folds = splits.stratified_folds(data.current)
    rows = (data.current.filter(~F.col("actual_outcome").eqNullSafe("ongoing")
                                & F.col("rule_based_score").isNotNull())
            .join(folds.select("applicant_id", "fold"), "applicant_id")
            .select("fold", is_default(F.col("actual_outcome")).alias("label"),
                    decisions.rules_risk(F.col("rule_based_score")).alias("risk")))
    auc = metrics.roc_auc(rows, "label", "risk", ["fold"])
    return auc.filter(F.col("auc").isNotNull())


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's C of each frozen model's hazard ratios on the test rows."""
    data = LoanData(spark, data_dir, cut=True)
    return survival.concordance_index(data.with_labels(data.test_rows()))


def cox_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox loss, gradient and Hessian at each frozen model's margins over the train rows."""
    data = LoanData(spark, data_dir, cut=True)
    return survival.cox_gradients(data.with_labels(data.train_rows()))


def riskiest_defaulter_for(data: LoanData) -> DataFrame:
    defaulted = data.current.filter(F.col("actual_outcome") == "defaulted").join(data.test_rows(), "applicant_id")
    rows = data.score(defaulted, ["applicant_id"])
    # Top-1 per model as an aggregate (max of a struct), not a sort of all rows.
    best = rows.groupBy("model_id").agg(
        F.max(F.struct(F.col("hazard_ratio"), (-F.col("applicant_id")).alias("_neg_id"),
                       F.col("margin"))).alias("_b"))
    return best.select("model_id", (-F.col("_b._neg_id")).alias("applicant_id"),
                       F.col("_b.margin").alias("margin"), F.col("_b.hazard_ratio").alias("hazard_ratio"))


def riskiest_defaulter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The defaulted test applicant with the highest hazard ratio, per model."""
    return riskiest_defaulter_for(LoanData(spark, data_dir, cut=True))
