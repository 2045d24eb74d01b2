"""Data-quality rules over the raw feed, with a quarantine of breaking rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.feed import normalised_columns
from riskloom.schema import DOUBLE_COLUMNS, FEED_COLUMNS

RULES = ["exact_repeat", "superseded", "unknown_employment_status", "unknown_decision",
         "unknown_outcome", "unknown_state", "missing_outcome", "nan_value",
         "default_without_days", "days_on_non_default"]


def flag_rules(feed: DataFrame) -> DataFrame:
    """Raw rows with ``rules``: the per-row rules each breaks (exact repeats excluded).

    The applicant's greatest received_at comes from a hash aggregate joined
    back on the key (AQE splits a skewed key in that join).
    """
    normed = feed.select(*[F.col(c).alias(f"_raw_{c}") for c in FEED_COLUMNS], *normalised_columns())
    latest = feed.groupBy("applicant_id").agg(F.max("received_at").alias("_max_received"))
    rows = normed.join(latest, normed["applicant_id"] == latest["applicant_id"]).drop(latest["applicant_id"])

    def raw(c: str):
        return F.col(f"_raw_{c}")
    days = raw("days_to_default")
    checks = {
        "superseded": F.col("received_at") < F.col("_max_received"),
        "unknown_employment_status": raw("employment_status").isNotNull() & F.col("employment_status").isNull(),
        "unknown_decision": raw("rule_based_decision").isNotNull() & F.col("rule_based_decision").isNull(),
        "unknown_outcome": raw("actual_outcome").isNotNull() & F.col("actual_outcome").isNull(),
        "unknown_state": raw("state_code").isNotNull() & F.col("state_code").isNull(),
        "missing_outcome": raw("actual_outcome").isNull(),
        "nan_value": reduce(lambda a, b: a | b, [F.coalesce(F.isnan(raw(c)), F.lit(False)) for c in DOUBLE_COLUMNS]),
        "default_without_days": (F.col("actual_outcome") == "defaulted")
        & (days.isNull() | F.isnan(days) | (days <= 0)),
        "days_on_non_default": days.isNotNull() & ~F.isnan(days)
        & ~F.col("actual_outcome").eqNullSafe("defaulted"),
    }
    hits = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                     for name, c in checks.items()]))
    return rows.select(*[raw(c).alias(c) for c in FEED_COLUMNS], hits.alias("rules"))


def exact_repeats(feed: DataFrame) -> DataFrame:
    """Each extra copy of a row equal in all columns, as (applicant_id, copies)."""
    return (feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(*FEED_COLUMNS, (F.col("_n") - 1).alias("copies")))


def rule_counts(flagged: DataFrame, repeats: DataFrame, spark) -> DataFrame:
    """One row per rule, all listed even at zero: rows and distinct applicants."""
    per_rule = (flagged.select("applicant_id", F.explode("rules").alias("rule"))
                .groupBy("rule").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("applicant_id").alias("applicants")))
    rep = repeats.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
                      F.count_distinct("applicant_id").alias("applicants")) \
        .select(F.lit("exact_repeat").alias("rule"), "rows", "applicants")
    all_rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    counts = per_rule.unionByName(rep)
    return all_rules.join(counts, "rule", "left").select(
        "rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"))
