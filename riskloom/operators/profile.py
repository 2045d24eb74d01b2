"""Exploratory profiles of current applications: counts, rates, box
statistics, the misrepresentation screen, score density and score bands."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import document_status, is_default, utc_date
from riskloom.operators.features import income_ratio
from riskloom.operators.ranking import exact_quantiles
from riskloom.schema import RULE_BANDS


def known_outcomes(df: DataFrame) -> DataFrame:
    """Keep repaid or defaulted loans; a NULL outcome is dropped."""
    return df.filter(F.col("actual_outcome").isin("repaid", "defaulted"))


def outcome_counts(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("actual_outcome").isNotNull())
            .groupBy("actual_outcome").agg(F.count(F.lit(1)).alias("n")))


def _rate_aggs():
    d = is_default(F.col("actual_outcome"))
    return [F.count(F.lit(1)).alias("n"), F.sum(d).cast("bigint").alias("defaults")]


def _with_pct(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    return df.select(*keys, "n", "defaults", *(extra or []),
                     (F.lit(100.0) * F.col("defaults") / F.col("n")).alias("default_rate_pct"))


def default_rate_by(current: DataFrame, by: str) -> DataFrame:
    """100 x defaults / n per non-NULL group; ongoing loans stay in n."""
    agg = current.filter(F.col(by).isNotNull()).groupBy(by).agg(*_rate_aggs())
    return _with_pct(agg, [by])


def missing_docs_default_rate(current: DataFrame) -> DataFrame:
    rows = known_outcomes(current).withColumn(
        "document_status", document_status(F.col("documented_monthly_income")))
    return _with_pct(rows.groupBy("document_status").agg(*_rate_aggs()), ["document_status"])


def employment_levels(current: DataFrame) -> DataFrame:
    counts = (current.filter(F.col("employment_status").isNotNull())
              .groupBy("employment_status").agg(F.count(F.lit(1)).alias("n")))
    # The level table has one row per distinct status, so a global window is cheap.
    return counts.withColumn("levels", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))


def default_rate_by_state_month(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("state_code").isNotNull()).withColumn(
        "month", F.trunc(utc_date(F.col("applied_at")), "month"))
    agg = rows.groupBy("state_code", "month").agg(
        *_rate_aggs(), F.count_if(F.col("actual_outcome") == "ongoing").alias("ongoing"))
    return _with_pct(agg, ["state_code", "month"], ["ongoing"])


def income_ratio_rows(current: DataFrame) -> DataFrame:
    """Known-outcome rows with documents and a finite, unsnapped income ratio."""
    rows = known_outcomes(current).filter(F.col("documented_monthly_income").isNotNull())
    rows = rows.select("applicant_id", "actual_outcome", income_ratio().alias("ratio"))
    return rows.filter(F.col("ratio").isNotNull()
                       & ~F.col("ratio").isin(float("inf"), float("-inf")))


def box_stats(rows: DataFrame, value: str = "ratio", by: str = "actual_outcome") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts.

    Quartiles are exact order statistics from the bucketed ranking helper;
    the per-group fences are a tiny table joined back by broadcast, and the
    whiskers and outliers come from one more conditional aggregate.
    """
    q = exact_quantiles(rows, [by], value, [0.25, 0.5, 0.75])
    # One row per group, reused three times below: keep it rather than recompute.
    wide = q.groupBy(by).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3")).persist()
    iqr = F.col("q3") - F.col("q1")
    fences = wide.select(by, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    v = F.col(value)
    whiskers = (rows.join(F.broadcast(fences), by)
                .groupBy(by).agg(
                    F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                    F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high")))
    flagged = (rows.join(F.broadcast(whiskers.select(by, "whisker_low", "whisker_high")), by)
               .groupBy(by).agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
                                .alias("outliers")))
    return (wide.join(whiskers.select(by, "whisker_low", "whisker_high"), by).join(flagged, by)
            .select(by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", "outliers"))


def misrepresentation_screen(rows: DataFrame, cut: float = 3.0) -> DataFrame:
    """Flag ratio > cut (strictly), with per-outcome flagged and row counts."""
    flagged = rows.withColumn("flagged", F.col("ratio") > cut)
    per = flagged.groupBy("actual_outcome").agg(
        F.count_if(F.col("flagged")).alias("flagged_in_outcome"),
        F.count(F.lit(1)).alias("outcome_rows"))
    return flagged.join(F.broadcast(per), "actual_outcome").select(
        "applicant_id", "actual_outcome", "ratio", "flagged", "flagged_in_outcome", "outcome_rows")


def score_density(current: DataFrame, points: int = 200, reach: float = 3.0) -> DataFrame:
    """Gaussian KDE of the rule score per known outcome, each normalised on its own.

    Bandwidth: sample standard deviation x n^(-1/5).  Scores are reduced to
    distinct (outcome, score) counts before they meet the grid, so the grid
    join grows with distinct scores, not rows; the grid is 200 points per
    outcome and broadcast.
    """
    rows = known_outcomes(current).filter(F.col("rule_based_score").isNotNull())
    s = F.col("rule_based_score")
    stats = rows.groupBy("actual_outcome").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(s).alias("sd"), F.min(s).alias("lo"), F.max(s).alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "b", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start = F.col("lo") - reach * F.col("b")
    stop = F.col("hi") + reach * F.col("b")
    grid = stats.select("actual_outcome", "n", "b", start.alias("_start"), stop.alias("_stop"),
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("_start") + F.col("point") * (F.col("_stop") - F.col("_start"))
                           / float(points - 1))
    values = rows.groupBy("actual_outcome", s.alias("score")).agg(F.count(F.lit(1)).alias("cnt"))
    z = (F.col("x") - F.col("score")) / F.col("b")
    kernel = F.col("cnt") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = (values.join(F.broadcast(grid), "actual_outcome")
            .groupBy("actual_outcome", "point", "x", "n", "b")
            .agg(F.sum(kernel).alias("_k")))
    return dens.select("actual_outcome", F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") / (F.col("n") * F.col("b"))).alias("density"))


def score_bands(current: DataFrame, cuts: tuple[float, float] = RULE_BANDS) -> DataFrame:
    """Outcome mix in the deny (< 50), review and approve (>= 75) bands."""
    lo, hi = cuts
    s = F.col("rule_based_score")
    rows = known_outcomes(current).filter(s.isNotNull()).withColumn(
        "band", F.when(s < lo, "deny").when(s < hi, "review").otherwise("approve"))
    counts = rows.groupBy("band", "actual_outcome").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("band"))
    return counts.select("band", "actual_outcome", "n", (F.col("n") / total).alias("share"))
