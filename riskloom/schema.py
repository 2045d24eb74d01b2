"""Schemas and the fixed vocabularies of the loan data."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw application feed, one row per received record.
FEED_SCHEMA = T.StructType([
    T.StructField("applicant_id", T.LongType()),
    T.StructField("stated_monthly_income", T.DoubleType()),
    T.StructField("documented_monthly_income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("bank_ending_balance", T.DoubleType()),
    T.StructField("bank_has_overdrafts", T.BooleanType()),
    T.StructField("bank_has_consistent_deposits", T.BooleanType()),
    T.StructField("monthly_withdrawals", T.DoubleType()),
    T.StructField("monthly_deposits", T.DoubleType()),
    T.StructField("num_documents_submitted", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("rule_based_score", T.DoubleType()),
    T.StructField("rule_based_decision", T.StringType()),
    T.StructField("actual_outcome", T.StringType()),
    T.StructField("days_to_default", T.DoubleType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("applicant_note", T.StringType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
DOUBLE_COLUMNS = [f.name for f in FEED_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# The application columns that a CSV upload carries besides applicant_id.
UPLOAD_VALUE_COLUMNS = FEED_COLUMNS[1:15] + ["applicant_note"]

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("trained_at", T.TimestampType()),
])

NODES_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("missing_child", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

# Category vocabularies after normalisation.
EMPLOYMENT_LEVELS = ["employed", "self_employed", "unemployed"]
DECISIONS = ["approved", "flagged_for_review", "denied"]
OUTCOMES = ["repaid", "defaulted", "ongoing"]

# The 17 model features, in the canonical order every model uses.
FEATURES = [
    "stated_monthly_income",
    "documented_monthly_income",
    "loan_amount",
    "bank_ending_balance",
    "bank_has_overdrafts",
    "bank_has_consistent_deposits",
    "monthly_withdrawals",
    "monthly_deposits",
    "num_documents_submitted",
    "dti_ratio",
    "loan_to_income_ratio",
    "balance_to_loan_ratio",
    "missing_docs_flag",
    "income_discrepancy_ratio",
    "employment_status_employed",
    "employment_status_self_employed",
    "employment_status_unemployed",
]

# Integer-typed features; all others are doubles.
INT_FEATURES = {
    "bank_has_overdrafts", "bank_has_consistent_deposits", "num_documents_submitted",
    "missing_docs_flag", "employment_status_employed", "employment_status_self_employed",
    "employment_status_unemployed",
}

# Constants of the labelling rules.
REPAID_DURATION = 180.0          # a repaid loan is observed for the full term
CENSOR_LOW, CENSOR_HIGH = 30, 180  # ongoing loans: uniform whole days, inclusive
EDA_DEFAULT_HORIZON = 1095.0     # exploratory horizon when no default has a duration
HONEST_BAND = (0.85, 1.10)       # income ratios inside this closed band snap to 1.0
RULE_BANDS = (50.0, 75.0)        # rule score cut-offs: deny below 50, approve from 75
SEED = 42
