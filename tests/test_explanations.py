"""Explanations of a model small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from riskloom.plans.context import LoanData
from riskloom.schema import FEATURES, FEED_SCHEMA, MODELS_SCHEMA, NODES_SCHEMA
from tests.conftest import data_dir

#: 0.1, plus -0.4 below a loan of 1000 and 0.2 from there on, plus 0.5 below 2 documents and -0.1 from there on.
#: A fourth of the training weight had the large loans, and half had few documents.
BASE = 0.1 + (0.75 * -0.4 + 0.25 * 0.2) + (0.5 * 0.5 + 0.5 * -0.1)


def by_hand(loan: float, documents: int | None) -> dict[str, float]:
    values = dict.fromkeys(FEATURES, 0.0)
    values["loan_amount"] = (-0.4 if loan < 1000 else 0.2) - (0.75 * -0.4 + 0.25 * 0.2)
    values["num_documents_submitted"] = (0.5 if documents is None or documents < 2 else -0.1) - 0.2
    return values


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Thirty made-up applications and a model of two trees with one split each."""
    root = tmp_path_factory.mktemp("small-model")
    at = dt.datetime(2025, 5, 1)
    rows = []
    for i in range(30):
        row = dict.fromkeys(FEED_SCHEMA.names) | {
            "applicant_id": i, "loan_amount": 500.0 + 200 * (i % 7), "num_documents_submitted": [None, 0, 2, 5][i % 4],
            "actual_outcome": "defaulted" if i % 2 else "repaid", "days_to_default": 40.0, "applied_at": at, "received_at": at,
            "employment_status": "employed", "rule_based_decision": "approved", "rule_based_score": 80.0}
        rows.append(tuple(row[c] for c in FEED_SCHEMA.names))
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(root / "loan_applications.parquet"))
    spark.createDataFrame([(7, "small", 0.1, 1, 1.0, 2, FEATURES, at)], MODELS_SCHEMA) \
        .write.parquet(str(root / "risk_models.parquet"))
    nodes = [(7, 0, 0, "loan_amount", 1000.0, 1, 2, 1, None, 40.0), (7, 0, 1, None, None, None, None, None, -0.4, 30.0),
             (7, 0, 2, None, None, None, None, None, 0.2, 10.0),
             (7, 1, 0, "num_documents_submitted", 2.0, 1, 2, 1, None, 40.0), (7, 1, 1, None, None, None, None, None, 0.5, 20.0),
             (7, 1, 2, None, None, None, None, None, -0.1, 20.0)]
    spark.createDataFrame(nodes, NODES_SCHEMA).write.parquet(str(root / "risk_model_nodes.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def tested(spark, folder):
    """Loan amount, documents and outcome of the test applicants."""
    data = LoanData(spark, folder)
    rows = data.current.join(data.test_rows(), "applicant_id").collect()
    assert len(rows) == 6
    return {r.applicant_id: (r.loan_amount, r.num_documents_submitted, r.actual_outcome) for r in rows}


@pytest.fixture(scope="module")
def ranking(tested):
    """Features by mean absolute attribution, equal ones in canonical order."""
    parts = [by_hand(loan, documents) for loan, documents, _ in tested.values()]
    mean = {f: sum(abs(p[f]) for p in parts) / len(parts) for f in FEATURES}
    return [(f, mean[f]) for f in sorted(FEATURES, key=lambda f: (-round(mean[f], 12), FEATURES.index(f)))]
