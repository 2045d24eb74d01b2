"""Fairness audits of each frozen model against the rules: per employment
group, per region and per document status, with the gaps between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import document_status
from riskloom.operators import fairness
from riskloom.plans.context import LoanData
from riskloom.plans.evaluation import decided_rows


def fairness_audit_for(data: LoanData) -> DataFrame:
    return fairness.fairness_table(decided_rows(data), "employment_status")


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and error rates of rules and model per employment group."""
    return fairness_audit_for(LoanData(spark, data_dir, cut=True))


def parity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval-rate gaps between employment groups, beside their default-rate gap."""
    table = fairness_audit_for(LoanData(spark, data_dir, cut=True))
    return fairness.pair_gaps(table, "employment_status", {
        "rules_approval_gap": "rules_approval_rate", "model_approval_gap": "model_approval_rate",
        "default_rate_gap": "default_rate"})


def equalized_odds_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and FNR differences between employment groups, per system."""
    table = fairness_audit_for(LoanData(spark, data_dir, cut=True))
    return fairness.pair_gaps(table, "employment_status", {
        "rules_fpr_gap": "rules_fpr", "rules_fnr_gap": "rules_fnr",
        "model_fpr_gap": "model_fpr", "model_fnr_gap": "model_fnr"})


def excluded_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment groups that the rules never approve."""
    return fairness.excluded_groups(fairness_audit_for(LoanData(spark, data_dir, cut=True)))


def fairness_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fairness table per region under each model's global threshold."""
    table = fairness.fairness_table(decided_rows(LoanData(spark, data_dir, cut=True)), "state_code")
    return table.select("model_id", "state_code", *fairness.RATE_COLUMNS)


def fairness_by_document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fairness table for applicants with and without documented income."""
    rows = decided_rows(LoanData(spark, data_dir, cut=True)).withColumn(
        "document_status", document_status(F.col("documented_monthly_income")))
    table = fairness.fairness_table(rows, "document_status")
    return table.select("model_id", "document_status", *fairness.RATE_COLUMNS)
