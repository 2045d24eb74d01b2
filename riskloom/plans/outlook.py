"""What the frozen models say about the time ahead: probabilities of default by
a given day of the loan, and the losses to expect from loans still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import survival
from riskloom.operators.features import with_survival_labels
from riskloom.plans.context import LoanData
from riskloom.plans.monitoring import month
from riskloom.schema import REPAID_DURATION
from riskloom.session import join_checked, run_dir, stored

HORIZONS = (30, 60, 90, 120, 150, 180)


def with_baseline(data: LoanData, keep: list[str], store: str | None) -> tuple[DataFrame, DataFrame]:
    """Scored current applications with ``duration`` and the columns ``keep``, and each model's baseline hazard.

    The baseline is fitted on the train rows and stored as a table in
    ``store``, for scoring later applications.
    """
    rows = with_survival_labels(data.current).withColumn("month", month(F.col("applied_at")))
    scored = data.score(rows, ["applicant_id", "duration", "event", *keep]).where("margin is not null")
    baseline = survival.baseline_hazard(scored.join(data.train_rows(), "applicant_id"))
    store = store or run_dir(data.spark, "baseline_hazards")
    baseline.write.parquet(store)
    return scored, data.spark.read.schema(baseline.schema).parquet(store)


def default_probability_over_time(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every current application's probability of having defaulted by day 30, 60, ... 180, under each frozen model.

    ``store`` is the new folder for the models' baseline hazards; by default
    one under the shared folder.
    """
    scored, baseline = with_baseline(LoanData(spark, data_dir, cut=True), [], store)
    # One row per model.
    upto = baseline.groupBy("model_id").agg(*[
        F.sum(F.when(F.col("time") <= day, F.col("step")).otherwise(0.0)).alias(f"_{day}") for day in HORIZONS])
    return scored.join(F.broadcast(upto), "model_id", "left").select("model_id", "applicant_id", *[
        (-F.expm1(-F.col("hazard_ratio") * F.coalesce(f"_{day}", F.lit(0.0)))).alias(f"default_by_{day}")
        for day in HORIZONS])


def forecast_open_loan_losses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Defaults and losses to expect from ongoing loans until the end of their term, per model and application month.

    A loan that has run for some days without default can only default in the
    days left.  An unknown amount counts as 0.
    """
    keep = ["actual_outcome", "loan_amount", "month"]
    scored, baseline = with_baseline(LoanData(spark, data_dir, cut=True), keep, store)
    loans = scored.where("actual_outcome = 'ongoing'")
    days = loans.select("model_id", F.explode(F.array("duration", F.lit(float(REPAID_DURATION)))).alias("time")).distinct()
    left = stored(survival.hazard_left(baseline, days, REPAID_DURATION)).withColumnRenamed("time", "duration")
    chance = -F.expm1(-F.col("hazard_ratio") * F.col("left"))
    amount = F.coalesce("loan_amount", F.lit(0.0))
    return join_checked(loans, left, ["model_id", "duration"]).groupBy("model_id", "month").agg(
        F.count("*").alias("open_loans"), F.sum(amount).alias("open_amount"),
        F.sum(chance).alias("expected_defaults"), F.sum(chance * amount).alias("expected_loss"))
