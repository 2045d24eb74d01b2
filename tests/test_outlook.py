"""Default probabilities over time, expected losses, approval trade-offs, AUC differences and record history."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.plans import ingest, outlook, tradeoffs
from riskloom.plans.context import LoanData
from riskloom.schema import FEED_COLUMNS, FEED_SCHEMA
from riskloom.sources import feed
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def scored(spark):
    """Scores and labels of all applications, and each model's cumulative baseline hazard by a plain loop."""
    data = LoanData(spark, data_dir(), cut=True)
    rows = data.with_labels(data.split.select("applicant_id")).where("margin is not null") \
        .join(data.split.select("applicant_id", "split"), "applicant_id") \
        .join(data.current.select("applicant_id", "actual_outcome", "loan_amount", "applied_at"), "applicant_id").collect()
    train = defaultdict(list)
    for r in rows:
        if r.split == "train" and r.duration is not None:
            train[r.model_id].append((r.duration, r.event, r.hazard_ratio))

    def hazard(model, day):
        own = train[model]
        return sum(sum(e for d, e, _ in own if d == t) / sum(w for d, _, w in own if d >= t)
                   for t in {d for d, e, _ in own if e == 1 and d <= day})

    return rows, hazard


def test_default_probability_over_time(spark, scored, tmp_path):
    rows, hazard = scored
    store = str(tmp_path / "baseline")
    got = {(r.model_id, r.applicant_id): r for r in outlook.default_probability_over_time(spark, data_dir(), store).collect()}
    assert len(got) == len(rows)
    upto = {(m, day): hazard(m, day) for m in {r.model_id for r in rows} for day in outlook.HORIZONS}
    for r in rows:
        found = [got[r.model_id, r.applicant_id][f"default_by_{day}"] for day in outlook.HORIZONS]
        assert found == pytest.approx([1 - math.exp(-r.hazard_ratio * upto[r.model_id, day]) for day in outlook.HORIZONS])
        assert found == sorted(found)
    assert spark.read.parquet(store).columns == ["model_id", "time", "step"]


def test_forecast_of_open_loans(spark, scored):
    rows, hazard = scored
    known, want = {}, defaultdict(lambda: np.zeros(4))
    for r in rows:
        if r.actual_outcome == "ongoing":
            for day in (r.duration, 180):
                known.setdefault((r.model_id, day), hazard(r.model_id, day))
            p = 1 - math.exp(-r.hazard_ratio * (known[r.model_id, 180] - known[r.model_id, r.duration]))
            amount = r.loan_amount or 0
            want[r.model_id, r.applied_at.date().replace(day=1)] += (1, amount, p, p * amount)
    got = {(r.model_id, r.month): (r.open_loans, r.open_amount, r.expected_defaults, r.expected_loss)
           for r in outlook.forecast_open_loan_losses(spark, data_dir()).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(values), rel=1e-7, abs=1e-9)


def decided(spark, sizes):
    """Made-up scored rows with many ties; model 9's size is 1, and some risks are missing."""
    rng, rows = random.Random(3), []
    for model, n in sizes.items():
        for i in range(n):
            margin = None if n > 5 and i % 17 == 0 else rng.choice([-1.0, 0.1 + 0.2, 0.3, 0.5, rng.gauss(0, 1)])
            score = None if n > 5 and i % 23 == 0 else float(rng.choice([10, 40, 40, 75, rng.randint(0, 100)]))
            rows.append((model, i, rng.randint(0, 1), margin, None if margin is None else math.exp(margin), score,
                         rng.choice([None, 100.0, 250.0])))
    schema = "model_id long, applicant_id long, label int, margin double, hazard_ratio double, rule_based_score double, loan_amount double"
    own = defaultdict(list)
    for r in rows:
        if r[3] is not None and r[5] is not None:
            own[r[0]].append((r[2], {"model": round(r[3], 9), "rules": 1 - r[5] / 100}, r[6] or 0.0))
    return tradeoffs.both_risks(spark.createDataFrame(rows, schema)), own


def test_tradeoff_curve(spark):
    rows, own = decided(spark, {1: 300, 2: 40, 9: 1})
    got = tradeoffs.tradeoff_curve(rows).collect()
    assert len(got) == len({(r.model_id, r.system, r.approval_pct) for r in got}) == 600
    for r in got:
        part = own[r.model_id]
        threshold = sorted(risks[r.system] for _, risks, _ in part)[r.approval_pct * (len(part) - 1) // 100]
        let_in = [(label, amount) for label, risks, amount in part if risks[r.system] <= threshold]
        assert r.threshold == pytest.approx(math.exp(threshold) if r.system == "model" else threshold)
        assert (r.approved, r.approved_defaults) == (len(let_in), sum(label for label, _ in let_in))
        assert (r.approved_amount, r.defaulted_amount) == (sum(a for _, a in let_in), sum(a for label, a in let_in if label))
        assert r.default_rate == r.approved_defaults / r.approved


def test_auc_difference(spark):
    rows, own = decided(spark, {1: 300, 2: 40, 9: 1})
    got = {r.model_id: r for r in tradeoffs.auc_difference(rows).collect()}
    assert got.keys() == own.keys()
    assert got[9].p + got[9].q == 1 and got[9].model_auc is got[9].difference is got[9].lower is None
    for model in (1, 2):
        sides = {label: [risks for one, risks, _ in own[model] if one == label] for label in (0, 1)}
        right = lambda system: np.array([[(a[system] > b[system]) + (a[system] == b[system]) / 2 for b in sides[0]] for a in sides[1]])
        gap = right("model") - right("rules")
        error = math.sqrt(gap.mean(1).var(ddof=1) / len(sides[1]) + gap.mean(0).var(ddof=1) / len(sides[0]))
        r = got[model]
        assert (r.p, r.q) == (len(sides[1]), len(sides[0]))
        assert (r.model_auc, r.rules_auc, r.difference, r.std_error, r.lower, r.upper) == pytest.approx((
            right("model").mean(), right("rules").mean(), gap.mean(), error, gap.mean() - 1.959964 * error, gap.mean() + 1.959964 * error))


def test_versions_of_one_application(spark):
    start = datetime(2025, 1, 1)

    def record(applicant, day, **values):
        return tuple((values | {"applicant_id": applicant, "applied_at": start, "received_at": start + timedelta(day)}).get(c)
                     for c in FEED_COLUMNS)

    first = record(1, 0, loan_amount=float("nan"), employment_status=" Employed ")
    rows = [record(1, 9, loan_amount=5.0, actual_outcome="repaid"), first, first, record(1, 3, employment_status="employed"), record(2, 1)]
    got = feed.application_versions(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("applicant_id", "version").collect()
    day = lambda n: n if n is None else start + timedelta(n)
    assert [(r.applicant_id, r.version, r.valid_from, r.valid_to, r.changed_columns) for r in got] == [
        (1, 1, day(0), day(3), []), (1, 2, day(3), day(9), []),
        (1, 3, day(9), None, ["loan_amount", "employment_status", "actual_outcome"]), (2, 1, day(1), None, [])]


def test_latest_versions_are_the_current_applications(spark):
    history = ingest.application_history(spark, data_dir())
    latest = history.where("valid_to is null").withColumnRenamed("valid_from", "received_at").select(*FEED_COLUMNS)
    current = feed.load_current(spark, data_dir()).select(*FEED_COLUMNS)
    assert latest.count() == current.count() and latest.exceptAll(current).isEmpty()
    gaps = history.alias("a").join(history.alias("b"), F.expr("a.applicant_id = b.applicant_id and b.version = a.version + 1"))
    assert gaps.where("a.valid_to <> b.valid_from or b.valid_from <= a.valid_from").isEmpty()
