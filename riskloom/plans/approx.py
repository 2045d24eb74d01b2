"""Approximate versions of costly exact jobs: AUC over all resolved
applications, income-ratio percentiles, the matched threshold and distinct
applicants per region and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_default, utc_date
from riskloom.operators import approx, profile
from riskloom.plans.context import LoanData
from riskloom.sources import feed

PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
ACCURACY = 100_000


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram AUC of each model's hazard ratio over all resolved current applications."""
    data = LoanData(spark, data_dir, cut=True)
    resolved = data.current.filter(~F.col("actual_outcome").eqNullSafe("ongoing")) \
        .withColumn("label", is_default(F.col("actual_outcome")))
    rows = data.score(resolved, ["applicant_id", "label"])
    return approx.histogram_auc(rows, "label", "hazard_ratio", ["model_id"])


def approx_income_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the raw income ratio per known outcome, with exact n."""
    rows = profile.income_ratio_rows(LoanData(spark, data_dir).current)
    agg = rows.groupBy("actual_outcome").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ratio", PERCENTILES, ACCURACY).alias("_q"))
    return agg.select("actual_outcome", "n", F.posexplode("_q").alias("_i", "value")).select(
        "actual_outcome", F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("_i") + 1).alias("p"),
        "n", "value")


def approx_matched_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched-volume threshold from an approximate percentile; achieved rate exact."""
    data = LoanData(spark, data_dir, cut=True)
    rows = data.resolved_test_scored
    stats = rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("rules_approved").cast("bigint").alias("rules_approved"))
    stats = stats.withColumn("target_rate", F.col("rules_approved") / F.col("n").cast("double"))
    # The target rates are one number per model; percentile_approx needs them as literals.
    # Half a row below the target keeps rounding from picking the next higher value.
    stats = stats.withColumn("_at", F.greatest((F.col("rules_approved") - 0.5) / F.col("n"), F.lit(0.0)))
    targets = sorted({r["_at"] for r in stats.select("_at").collect()})
    if not targets:
        return stats.select("model_id", "n", "rules_approved", "target_rate",
                            F.lit(None).cast("double").alias("threshold"),
                            F.lit(None).cast("double").alias("achieved_rate"))
    q = rows.groupBy("model_id").agg(F.percentile_approx("hazard_ratio", targets, ACCURACY).alias("_q"))
    pick = F.element_at(F.col("_q"), F.array_position(F.array(*[F.lit(t) for t in targets]),
                                                      F.col("_at")).cast("int"))
    thr = stats.join(q, "model_id").select("model_id", "n", "rules_approved", "target_rate",
                                           pick.alias("threshold"))
    achieved = rows.join(F.broadcast(thr.select("model_id", "threshold")), "model_id").groupBy("model_id").agg(
        F.count_if(F.col("hazard_ratio") <= F.col("threshold")).alias("_ok"))
    return thr.join(achieved, "model_id").select(
        "model_id", "n", "rules_approved", "target_rate", "threshold",
        (F.col("_ok") / F.col("n").cast("double")).alias("achieved_rate"))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct applicants per normalised region and month over the raw feed."""
    raw = feed.normalise(feed.feed_from_dir(spark, data_dir))
    return raw.groupBy("state_code", F.trunc(utc_date(F.col("applied_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("applicant_id", rsd=0.005).alias("distinct_applicants"))
