"""Streaming jobs over the application feed, each run until the available
input is consumed.  State lives in files under a run folder of the shared
folder, so a stopped job restarts from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.context import LoanData
from riskloom.plans.evaluation import matched_threshold_for
from riskloom.session import run_dir, table_path
from riskloom.sources.keyed_store import path_exists
from riskloom.streaming import feed_streams


def stream_current_applications(spark: SparkSession, data_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The current applications table kept up to date from the feed stream."""
    root = root or run_dir(spark, "stream_current")
    return feed_streams.stream_current(spark, table_path(data_dir, "loan_applications"), root,
                                       max_files_per_trigger)


def stream_default_rate_by_employment(spark: SparkSession, data_dir: str, root: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Default rates per employment status, kept current while the feed streams in."""
    root = root or run_dir(spark, "stream_default_rates")
    return feed_streams.stream_default_rates(spark, table_path(data_dir, "loan_applications"), root,
                                             max_files_per_trigger)


def stream_score_applications(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Every frozen model's score for each applicant's latest record, as records stream in."""
    root = root or run_dir(spark, "stream_scores")
    ensembles = LoanData(spark, data_dir, cut=True).ensembles
    return feed_streams.stream_scores(spark, table_path(data_dir, "loan_applications"), root, ensembles,
                                      max_files_per_trigger=max_files_per_trigger)


def stream_matched_decisions(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Approve or deny streaming applications with each model's stored matched threshold."""
    root = root or run_dir(spark, "stream_decisions")
    data = LoanData(spark, data_dir, cut=True)
    path = os.path.join(root, "thresholds")
    # A restarted stream keeps the thresholds of its first run.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        matched_threshold_for(data).select("model_id", "threshold").write.mode("overwrite").parquet(path)
    thresholds = spark.read.parquet(path)
    out = feed_streams.stream_scores(spark, table_path(data_dir, "loan_applications"), root, data.ensembles,
                                     thresholds=thresholds, max_files_per_trigger=max_files_per_trigger)
    return out.select("model_id", "applicant_id", "hazard_ratio", "threshold", "approved")
