"""Exploratory jobs over current applications: outcome counts, default
rates, survival curves, income-ratio statistics and rule-score profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import decisions, features, metrics, profile, survival
from riskloom.plans.context import LoanData


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_counts(LoanData(spark, data_dir).current)


def default_rate_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.default_rate_by(LoanData(spark, data_dir).current, "employment_status")


def missing_docs_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_docs_default_rate(LoanData(spark, data_dir).current)


def employment_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.employment_levels(LoanData(spark, data_dir).current)


def default_rate_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.default_rate_by_state_month(LoanData(spark, data_dir).current)


def kaplan_meier_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.eda_durations(LoanData(spark, data_dir).current)
    return survival.kaplan_meier(rows)


def survival_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.eda_durations(LoanData(spark, data_dir).current)
    return survival.greenwood_band(survival.kaplan_meier(rows))


def income_ratio_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(profile.income_ratio_rows(LoanData(spark, data_dir).current))


def misrepresentation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.misrepresentation_screen(profile.income_ratio_rows(LoanData(spark, data_dir).current))


def rule_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.score_density(LoanData(spark, data_dir).current)


def rule_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.score_bands(LoanData(spark, data_dir).current)


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.baseline_predictions(LoanData(spark, data_dir).current)


def rule_report(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rules ('denied' or 'flagged' predicts default) against outcomes on resolved rows."""
    resolved = rows.filter(~F.col("actual_outcome").eqNullSafe("ongoing")).select(
        *(by or []), F.col("actual_outcome").eqNullSafe("defaulted").cast("int").alias("label"),
        decisions.pred_listed(F.col("rule_based_decision")).alias("pred"))
    return metrics.confusion_report(resolved, "label", "pred", by)


def baseline_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and error rates of the rules on all resolved current applications."""
    return rule_report(LoanData(spark, data_dir).current)
