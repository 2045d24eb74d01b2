"""Jobs for choosing between rules and models: what every approval rate lets
in, and whether a difference in AUC is more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import decisions
from riskloom.operators.ranking import ordered_cumsum
from riskloom.plans.context import LoanData
from riskloom.plans.monitoring import MARGIN_DECIMALS, with_current
from riskloom.session import stored

NORMAL_95 = 1.959964


def both_risks(scored: DataFrame) -> DataFrame:
    """Rows that have both risks, with ``rules_risk`` and the place-giving ``model_rank`` and ``rules_rank``.

    Margins that differ only by the order of addition share one rank.
    """
    rules = decisions.rules_risk(F.col("rule_based_score"))
    return scored.withColumn("rules_risk", rules).where("hazard_ratio is not null and rules_risk is not null") \
        .withColumn("model_rank", F.round("margin", MARGIN_DECIMALS)).withColumn("rules_rank", F.col("rules_risk"))


def tradeoff_curve(rows: DataFrame) -> DataFrame:
    """Approvals, defaults and amounts per model, system and approval rate of 1 to 100 percent.

    ``rows`` has the columns of ``both_risks``, ``label`` and ``loan_amount``.
    """
    by, sums = ["model_id", "system"], ["approved", "approved_defaults", "approved_amount", "defaulted_amount"]
    systems = F.array(*[F.struct(F.lit(s).alias("system"), F.col(f"{s}_rank").alias("rank"), F.col(risk).alias("risk"))
                        for s, risk in (("rules", "rules_risk"), ("model", "hazard_ratio"))])
    amount, bad = F.coalesce("loan_amount", F.lit(0.0)), F.col("label") == 1
    counts = stored(rows.select("model_id", amount.alias("amount"), bad.alias("bad"), F.inline(systems))
                    .groupBy(*by, "rank").agg(
                        F.max("risk").alias("threshold"), F.count("*").alias("approved"),
                        F.count_if("bad").alias("approved_defaults"), F.sum("amount").alias("approved_amount"),
                        F.sum(F.expr("if(bad, amount, 0.0)")).alias("defaulted_amount")))
    # One row per model and system.
    sizes = counts.groupBy(*by).agg((F.sum("approved") - 1).alias("last"))
    totals = ordered_cumsum(counts, by, "rank", sums).join(F.broadcast(sizes), by)
    # The whole percentages whose position floor(percent * last / 100) falls on a row of this rank.
    first_from = "if(last = 0, if({0} = 0, 1, 101), (100 * ({0}) + last - 1) div last)"
    start = F.greatest(F.lit(1), F.expr(first_from.format("approved_below")))
    end = F.least(F.lit(100), F.expr(first_from.format("approved_below + approved")) - 1)
    percents = F.when(start <= end, F.sequence(start, end))
    return totals.select(*by, F.explode(percents.cast("array<int>")).alias("approval_pct"), "threshold",
                         *[(F.col(f"{c}_below") + F.col(c)).alias(c) for c in sums]) \
        .withColumn("default_rate", F.col("approved_defaults") / F.col("approved"))


def approval_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults and money that each approval rate lets in, for rules and frozen models, on resolved test applications."""
    data = LoanData(spark, data_dir, cut=True)
    scored = data.resolved_test_scored.select("model_id", "applicant_id", "label", "margin", "hazard_ratio", "rule_based_score")
    return tradeoff_curve(both_risks(with_current(data, scored, "loan_amount")))


def auc_difference(rows: DataFrame) -> DataFrame:
    """Both AUCs per model, their difference, and its standard error and 95% limits.

    The error follows from the places of single rows: the share of rows with
    the other label that a row is ranked rightly against, ties one half.
    ``rows`` has the columns of ``both_risks`` and ``label``.
    """
    placed = stored(rows.groupBy("model_id", "label", "model_rank", "rules_rank").agg(F.count("*").alias("n")))
    # One row per model.
    sizes = placed.groupBy("model_id").agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("p"),
                                           F.sum(F.expr("if(label = 0, n, 0)")).alias("q"))
    for system in ("model", "rules"):
        rank = f"{system}_rank"
        counts = stored(placed.groupBy("model_id", rank).agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("_p"),
                                                             F.sum(F.expr("if(label = 0, n, 0)")).alias("_q")))
        places = ordered_cumsum(counts, ["model_id"], rank, ["_p", "_q"]).join(F.broadcast(sizes), "model_id").select(
            "model_id", rank,
            F.try_divide(F.col("_q_below") + F.col("_q") / 2, F.col("q")).alias("_above"),
            F.try_divide(F.col("p") - F.col("_p_below") - F.col("_p") / 2, F.col("p")).alias("_under"))
        placed = placed.join(places, ["model_id", rank]) \
            .withColumn(f"{system}_place", F.expr("if(label = 1, _above, _under)")).drop("_above", "_under")
    gap = F.col("model_place") - F.col("rules_place")
    # Equal rows are counted, not repeated, so means and variances are weighted sums.
    of = lambda label, value: F.sum(F.when(F.col("label") == label, F.col("n") * value))
    means = stored(placed).groupBy("model_id").agg(
        of(1, F.col("model_place")).alias("_model"), of(1, F.col("rules_place")).alias("_rules"),
        of(1, gap).alias("_gap1"), of(0, gap).alias("_gap0")).join(sizes, "model_id")
    means = stored(means.select(
        "model_id", "p", "q", F.try_divide("_model", "p").alias("model_auc"), F.try_divide("_rules", "p").alias("rules_auc"),
        F.try_divide("_gap1", "p").alias("_mean1"), F.try_divide("_gap0", "q").alias("_mean0")))
    mean = F.when(F.col("label") == 1, F.col("_mean1")).otherwise(F.col("_mean0"))
    spread = placed.join(F.broadcast(means.select("model_id", "_mean1", "_mean0")), "model_id").groupBy("model_id").agg(
        of(1, F.pow(gap - mean, 2)).alias("_s1"), of(0, F.pow(gap - mean, 2)).alias("_s0"))
    variance = lambda s, n: F.try_divide(F.try_divide(F.col(s), F.col(n) - 1), F.col(n))
    return means.join(spread, "model_id") \
        .withColumn("difference", F.col("model_auc") - F.col("rules_auc")) \
        .withColumn("std_error", F.sqrt(variance("_s1", "p") + variance("_s0", "q"))) \
        .select("model_id", "p", "q", "model_auc", "rules_auc", "difference", "std_error",
                (F.col("difference") - NORMAL_95 * F.col("std_error")).alias("lower"),
                (F.col("difference") + NORMAL_95 * F.col("std_error")).alias("upper"))


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each frozen model's AUC differs from the rules' by more than chance, on resolved test applications."""
    return auc_difference(both_risks(LoanData(spark, data_dir, cut=True).resolved_test_scored))
