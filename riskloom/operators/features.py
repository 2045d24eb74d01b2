"""Model features and survival labels of current applications.

All of these are narrow projections: they run in the scan's stage, keep
whole-stage code generation and accept streaming frames too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    display_label, document_status, guarded_ratio, is_default,
)
from riskloom.functions.hashing import keyed_hash
from riskloom.schema import (
    CENSOR_HIGH, CENSOR_LOW, EDA_DEFAULT_HORIZON, EMPLOYMENT_LEVELS, FEATURES, HONEST_BAND,
    INT_FEATURES, REPAID_DURATION, SEED,
)


def income_ratio() -> Column:
    """Stated over documented income; NULL when documented is NULL or 0."""
    stated, documented = F.col("stated_monthly_income"), F.col("documented_monthly_income")
    return F.when(documented != 0, F.try_divide(stated, documented))


def snap_band(c: Column, lo: float, hi: float, to: float = 1.0) -> Column:
    """Values inside the closed band [lo, hi] become ``to``; others pass (not a clip)."""
    return F.when(c.between(lo, hi), F.lit(to)).otherwise(c)


def feature_columns() -> dict[str, Column]:
    """The 17 model features as expressions over a current application row."""
    lo, hi = HONEST_BAND
    cols: dict[str, Column] = {
        "stated_monthly_income": F.col("stated_monthly_income"),
        "documented_monthly_income": F.col("documented_monthly_income"),
        "loan_amount": F.col("loan_amount"),
        "bank_ending_balance": F.col("bank_ending_balance"),
        "bank_has_overdrafts": F.col("bank_has_overdrafts").cast("int"),
        "bank_has_consistent_deposits": F.col("bank_has_consistent_deposits").cast("int"),
        "monthly_withdrawals": F.col("monthly_withdrawals"),
        "monthly_deposits": F.col("monthly_deposits"),
        "num_documents_submitted": F.col("num_documents_submitted"),
        "dti_ratio": guarded_ratio(F.col("monthly_withdrawals"), F.col("monthly_deposits")),
        "loan_to_income_ratio": guarded_ratio(F.col("loan_amount"), F.col("stated_monthly_income")),
        "balance_to_loan_ratio": guarded_ratio(F.col("bank_ending_balance"), F.col("loan_amount")),
        "missing_docs_flag": F.col("documented_monthly_income").isNull().cast("int"),
        "income_discrepancy_ratio": snap_band(income_ratio(), lo, hi),
    }
    for level in EMPLOYMENT_LEVELS:
        cols[f"employment_status_{level}"] = F.col("employment_status").eqNullSafe(level).cast("int")
    return {name: cols[name].cast("int" if name in INT_FEATURES else "double") for name in FEATURES}


def with_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project ``keep`` columns (default ``applicant_id``) plus the 17 features in order."""
    keep = ["applicant_id"] if keep is None else keep
    feats = feature_columns()
    return df.select(*[F.col(c) for c in keep], *[feats[n].alias(n) for n in FEATURES])


def censor_time(key: Column | str, salt: str, lo: int, span: Column | int) -> Column:
    """A keyed uniform whole number ``lo + H(salt, key) mod span``."""
    span_col = span if isinstance(span, Column) else F.lit(span)
    return (F.lit(lo) + F.pmod(keyed_hash(salt, key), span_col.cast("bigint"))).cast("double")


def survival_columns() -> dict[str, Column]:
    """duration, event and signed_duration of the training labels.

    Defaulted: days to default as given.  Repaid: the full term.  Ongoing:
    a keyed uniform whole day in [30, 180].  A NULL outcome has no duration.
    """
    outcome = F.col("actual_outcome")
    event = is_default(outcome)
    duration = (
        F.when(outcome == "defaulted", F.col("days_to_default"))
        .when(outcome == "repaid", F.lit(REPAID_DURATION))
        .when(outcome == "ongoing",
              censor_time("applicant_id", f"censor:{SEED}", CENSOR_LOW, CENSOR_HIGH - CENSOR_LOW + 1))
    ).cast("double")
    signed = F.when(event == 1, duration).otherwise(-duration)
    return {"duration": duration, "event": event, "signed_duration": signed}


def with_survival_labels(df: DataFrame) -> DataFrame:
    cols = survival_columns()
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def eda_durations(current: DataFrame) -> DataFrame:
    """Exploratory durations: the horizon is the longest observed days_to_default.

    The horizon is one aggregate row joined back by broadcast (one row, so
    its size is fixed); every other step is narrow.
    """
    horizon = current.agg(
        F.coalesce(F.max("days_to_default"), F.lit(EDA_DEFAULT_HORIZON)).alias("_horizon"))
    outcome = F.col("actual_outcome")
    span = F.floor(F.col("_horizon"))
    other = F.when(span > 0, censor_time("applicant_id", f"eda:{SEED}", 1, span))
    duration = (F.when(outcome == "defaulted", F.col("days_to_default"))
                .when(outcome == "repaid", F.col("_horizon"))
                .otherwise(other)).cast("double")
    return (current.select("applicant_id", "employment_status", "actual_outcome", "days_to_default")
            .crossJoin(F.broadcast(horizon))
            .select("applicant_id", "employment_status", duration.alias("duration"),
                    is_default(outcome).alias("event")))


def display_labels(current: DataFrame) -> DataFrame:
    return current.select(
        "applicant_id",
        display_label(F.col("actual_outcome")).alias("outcome_label"),
        display_label(F.col("employment_status")).alias("employment_label"),
        document_status(F.col("documented_monthly_income")).alias("document_status"),
    )
