"""Jobs that watch the frozen models in use: calibrated probabilities, drift
of inputs and scores, an A/B test against the rules, and monthly alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_default, utc_date
from riskloom.functions.hashing import keyed_hash
from riskloom.operators import calibration, decisions, metrics
from riskloom.operators.drift import largest_shift
from riskloom.operators.features import with_features
from riskloom.operators.ranking import exact_quantiles, global_positions
from riskloom.plans.context import LoanData
from riskloom.plans.evaluation import decided_rows
from riskloom.schema import FEATURES, SEED
from riskloom.session import run_dir, stored

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
#: Margins that differ by less come from the order in which leaf values were added.
MARGIN_DECIMALS = 9
EQUAL_SHIFTS = 1e-12
DECILES = 10


def month(when: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_date(when), "month")


def calibrated(data: LoanData, store: str) -> DataFrame:
    """Scores of all current applications with ``default_probability``, ``actual_outcome`` and ``split``.

    The curves are fitted on the resolved train rows and stored as a table in ``store``.
    """
    scored = data.score(data.current, ["applicant_id", "actual_outcome"]).where("margin is not null") \
        .join(data.split.select("applicant_id", "split"), "applicant_id")
    resolved = ~F.col("actual_outcome").eqNullSafe("ongoing")
    curves = calibration.fit_curves(scored.where(resolved & (F.col("split") == "train"))
                                    .withColumn("label", is_default(F.col("actual_outcome"))))
    curves.write.parquet(store)
    curves = data.spark.read.schema(curves.schema).parquet(store)
    # One curve per model: broadcast.
    return scored.join(F.broadcast(curves), "model_id").withColumn(
        "default_probability", calibration.probability(F.col("margin"), F.col("a"), F.col("b")))


def calibrate_default_probability(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every current application's probability of default under each frozen model.

    ``store`` is the new folder for the models' curves (a, b), for scoring
    later applications; by default one under the shared folder.
    """
    rows = calibrated(LoanData(spark, data_dir, cut=True), store or run_dir(spark, "calibration_curves"))
    return rows.select("model_id", "applicant_id", "margin", "default_probability")


def risk_deciles(rows: DataFrame) -> DataFrame:
    """``decile`` 1 to 10 of each model's rows by margin, ties by applicant; their sizes differ by one at most."""
    rows = rows.withColumn("_m", F.round("margin", MARGIN_DECIMALS))
    placed = stored(global_positions(rows, ["model_id", "_m", "applicant_id"]))
    # One row per model.
    models = placed.groupBy("model_id").agg(F.min("_position").alias("_first"), F.count("*").alias("_n"))
    place = F.col("_position") - F.col("_first")
    return placed.join(F.broadcast(models), "model_id") \
        .withColumn("decile", (1 + F.floor(DECILES * place / F.col("_n"))).cast("int")) \
        .drop("_m", "_position", "_first", "_n")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed default rate per risk decile of each frozen model, on the resolved test rows."""
    rows = calibrated(LoanData(spark, data_dir, cut=True), run_dir(spark, "calibration_curves"))
    test = rows.where((F.col("split") == "test") & ~F.col("actual_outcome").eqNullSafe("ongoing"))
    return risk_deciles(test.select("model_id", "applicant_id", "margin", "actual_outcome", "default_probability")) \
        .groupBy("model_id", "decile").agg(
            F.count("*").alias("n"), F.avg("default_probability").alias("predicted_rate"),
            F.avg(is_default(F.col("actual_outcome")).cast("double")).alias("observed_rate"))


def feature_drift(data: LoanData) -> DataFrame:
    """``number, feature, month, n, missing_share, shift``; ``number`` is the feature's place in the canonical order."""
    rows = with_features(data.current.withColumn("applied_month", month(F.col("applied_at"))), ["applied_month"]) \
        .withColumnRenamed("applied_month", "month")
    each = lambda name, value: F.inline(F.array(*[
        F.struct(F.lit(i).alias("number"), F.lit(f).alias("feature"), value(f).alias(name)) for i, f in enumerate(FEATURES)]))
    # One row per month.
    months = stored(rows.groupBy("month").agg(
        F.count("*").alias("n"), *[F.avg(F.col(f).isNull().cast("double")).alias(f) for f in FEATURES]))
    shares = months.select("month", "n", each("missing_share", F.col))
    first = shares.groupBy("number").agg(F.min("month").alias("first_period"))
    values = rows.select("month", each("value", lambda f: F.col(f).cast("double")))
    shifts = largest_shift(values, ["number"], "month", "value", first)
    return shares.join(F.broadcast(shifts), ["number", "month"], "left")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution has moved from the first application month."""
    return feature_drift(LoanData(spark, data_dir, cut=True)).select("feature", "month", "n", "missing_share", "shift")


def score_drift(data: LoanData) -> DataFrame:
    rows = data.current.withColumn("month", month(F.col("applied_at")))
    scored = data.score(rows, ["month"]).where("margin is not null")
    keys = ["model_id", "month"]
    sizes = stored(scored.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("hazard_ratio").alias("mean_hazard")))
    quantiles = exact_quantiles(scored, keys, "hazard_ratio", list(QUANTILES.values())).groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for name, p in QUANTILES.items()])
    first = sizes.groupBy("model_id").agg(F.min("month").alias("first_period"))
    shifts = largest_shift(scored.withColumn("_m", F.round("margin", MARGIN_DECIMALS)), ["model_id"], "month", "_m", first)
    return sizes.join(quantiles, keys).join(shifts, keys).select(*keys, "n", "mean_hazard", *QUANTILES, "shift")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each model's hazard ratios per application month, and its distance from the first month's."""
    return score_drift(LoanData(spark, data_dir, cut=True))


def compare_arms(rows: DataFrame) -> DataFrame:
    """Per model and arm: approvals, their defaults and amounts, and the z value of a two-proportion test.

    ``rows`` has ``model_id, applicant_id, label, loan_amount, rules_approved,
    model_approved``.  A keyed hash of the applicant draws the arm, the same
    for every model; each arm follows its own system.
    """
    in_model = keyed_hash(f"ab:{SEED}", "applicant_id") % 2 == 1
    approved = F.when(in_model, F.col("model_approved")).otherwise(F.col("rules_approved")) == 1
    bad = approved & (F.col("label") == 1)
    amount = F.coalesce("loan_amount", F.lit(0.0))
    arms = stored(rows.groupBy("model_id", F.when(in_model, "model").otherwise("rules").alias("arm")).agg(
        F.count("*").alias("n"), F.count_if(approved).alias("approved"), F.count_if(bad).alias("approved_defaults"),
        F.sum(F.when(approved, amount).otherwise(0.0)).alias("approved_amount"),
        F.sum(F.when(bad, amount).otherwise(0.0)).alias("defaulted_amount")))
    rate = F.try_divide(F.col("approved_defaults"), F.col("approved"))
    arms = arms.withColumn("default_rate", rate)
    of = lambda arm, c: F.max(F.when(F.col("arm") == arm, F.col(c)))
    both = arms.groupBy("model_id").agg(
        (of("model", "default_rate") - of("rules", "default_rate")).alias("_gap"),
        F.try_divide(F.sum("approved_defaults"), F.sum("approved")).alias("_d"),
        (F.try_divide(F.lit(1.0), of("model", "approved")) + F.try_divide(F.lit(1.0), of("rules", "approved"))).alias("_i"))
    z = F.try_divide(F.col("_gap"), F.sqrt(F.col("_d") * (1 - F.col("_d")) * F.col("_i")))
    return arms.join(F.broadcast(both.select("model_id", z.alias("z"))), "model_id")


def with_current(data: LoanData, decided: DataFrame, *columns: str | Column) -> DataFrame:
    """Decided rows with more columns of the current application."""
    return decided.join(data.current.select("applicant_id", *columns), "applicant_id")


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomised A/B test of each frozen model against the rules on resolved test applications."""
    data = LoanData(spark, data_dir, cut=True)
    return compare_arms(with_current(data, decided_rows(data), "loan_amount"))


def monthly_auc(rows: DataFrame) -> DataFrame:
    """``model_id, month, p, q, model_auc, rules_auc`` of decided rows with their month."""
    keys = ["model_id", "month"]
    systems = F.array(
        F.struct(F.lit("rules").alias("system"), decisions.rules_risk(F.col("rule_based_score")).alias("risk")),
        F.struct(F.lit("model").alias("system"), F.col("hazard_ratio").alias("risk")))
    auc = metrics.roc_auc(rows.select(*keys, "label", F.inline(systems)), "label", "risk", [*keys, "system"])
    sizes = rows.groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("q"))
    return sizes.join(auc.groupBy(*keys).agg(*[
        F.max(F.when(F.col("system") == s, F.col("auc"))).alias(f"{s}_auc") for s in ("model", "rules")]), keys)


def most_drifted(drift: DataFrame) -> DataFrame:
    """``month, drifted_feature, feature_shift``: the largest shift; nearly equal ones go to the first feature."""
    known = drift.where("shift is not null")
    largest = known.groupBy("month").agg(F.max("shift").alias("feature_shift"))
    return known.join(F.broadcast(largest), "month").where(F.col("shift") >= F.col("feature_shift") - EQUAL_SHIFTS) \
        .groupBy("month").agg(F.min_by("feature", "number").alias("drifted_feature"), F.max("feature_shift").alias("feature_shift"))


def monitor_models(spark: SparkSession, data_dir: str, alerts: str | None = None) -> DataFrame:
    """Monthly health of each frozen model: drift of scores and inputs, and AUC beside the rules.

    ``alert`` marks months in which the model ranks worse than the rules.
    Those rows are also written to ``alerts``, a new folder; by default one
    under the shared folder.
    """
    data = LoanData(spark, data_dir, cut=True)
    keys = ["model_id", "month"]
    auc = monthly_auc(with_current(data, decided_rows(data), month(F.col("applied_at")).alias("month")))
    health = score_drift(data).select(*keys, F.col("shift").alias("score_shift")) \
        .join(most_drifted(feature_drift(data)), "month", "left").join(auc, keys, "left") \
        .na.fill(0, ["p", "q"]).withColumn("alert", F.col("model_auc") < F.col("rules_auc"))
    health = stored(health.select(*keys, "score_shift", "drifted_feature", "feature_shift", "p", "q", "model_auc",
                                  "rules_auc", "alert"))
    health.where("alert").write.parquet(alerts or run_dir(spark, "model_alerts"))
    return health


def rule_vs_model_disagreement(spark: SparkSession, data_dir: str, applicants: str | None = None) -> DataFrame:
    """Per model and employment group, how often rules and model decide differently, and how those loans ended.

    The applicants themselves go to ``applicants``, a new folder; by default
    one under the shared folder.
    """
    data = LoanData(spark, data_dir, cut=True)
    rows = stored(with_current(data, decided_rows(data), "actual_outcome").select(
        "model_id", "applicant_id", "employment_status", "rules_approved", "model_approved", "actual_outcome"))
    rows.where("rules_approved <> model_approved").write.parquet(applicants or run_dir(spark, "disagreements"))
    columns = [F.count("*").alias("n")]
    for system, other in (("rules", "model"), ("model", "rules")):
        alone = F.col(f"{system}_approved") > F.col(f"{other}_approved")
        columns += [F.count_if(alone).alias(f"{system}_only")]
        columns += [F.count_if(alone & (F.col("actual_outcome") == o)).alias(f"{system}_only_{o}")
                    for o in ("defaulted", "repaid")]
    return rows.where("employment_status is not null").groupBy("model_id", "employment_status").agg(*columns)
