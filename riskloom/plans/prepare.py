"""Data preparation jobs: the current applications table, model features,
survival labels, exploratory durations, splits and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features, splits
from riskloom.plans.context import LoanData
from riskloom.schema import FEATURES
from riskloom.session import run_dir
from riskloom.sources import feed


def load_applications(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the raw feed with its schema, keep each applicant's latest record,
    normalise it and write the current applications table to ``output``
    (a new folder under the shared folder by default).  Returns the written table."""
    output = output or run_dir(spark, "current_applications")
    current = feed.current_applications(feed.feed_from_dir(spark, data_dir))
    feed.write_current(current, output)
    return spark.read.schema(current.schema).parquet(output)


def load_applications_csv(spark: SparkSession, path: str) -> DataFrame:
    """Current applications from CSV files with a header."""
    return feed.current_applications(feed.read_feed_csv(spark, path))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model features, in canonical order, per current application."""
    return LoanData(spark, data_dir).features


def survival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """duration, event and signed_duration per current application."""
    return LoanData(spark, data_dir).labels


def eda_survival_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory durations with the horizon from the longest observed default."""
    return features.eda_durations(LoanData(spark, data_dir).current)


def canonical_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 80/20 holdout stratified on default."""
    return LoanData(spark, data_dir).split


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """fit / validation / test roles for tuning."""
    return splits.validation_split(LoanData(spark, data_dir).split)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds stratified on default."""
    return splits.stratified_folds(LoanData(spark, data_dir).current)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels for outcomes, employment groups and document status."""
    return features.display_labels(LoanData(spark, data_dir).current)


def survival_feature_table(data: LoanData) -> DataFrame:
    """applicant_id, the 17 features, duration and event."""
    return data.features.join(data.labels.select("applicant_id", "duration", "event"), "applicant_id") \
        .select("applicant_id", *FEATURES, "duration", "event")


def export_survival_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write features with survival labels as CSV files with a header; return them read back."""
    data = LoanData(spark, data_dir)
    table = survival_feature_table(data)
    output = output or run_dir(spark, "survival_features_csv")
    table.write.mode("overwrite").option("header", True).csv(output)
    return spark.read.schema(table.schema).option("header", True).csv(output)
