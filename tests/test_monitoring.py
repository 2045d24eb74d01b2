"""Calibration, drift and the A/B test against independently computed values."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import calibration, ranking
from riskloom.operators.drift import largest_shift
from riskloom.plans import monitoring
from riskloom.plans.context import LoanData
from riskloom.schema import FEATURES
from tests.conftest import data_dir


def loss(a: float, b: float, rows: list[tuple]) -> float:
    p, q = sum(y for _, y in rows), sum(1 - y for _, y in rows)
    total = 0.0
    for x, y in rows:
        t, u = ((p + 1) / (p + 2) if y else 1 / (q + 2)), a * x + b
        total += max(u, 0) + math.log1p(math.exp(-abs(u))) - t * u
    return total


def test_curves_minimise_the_loss(spark):
    rng = random.Random(1)
    groups = {
        1: [(x := round(rng.gauss(3, 2), 2), int(rng.random() < 1 / (1 + math.exp(1 - x)))) for _ in range(600)],
        2: [(float(i), int(i > 20)) for i in range(40)],  # the score separates the labels
        3: [(0.5, 1), (0.5, 0), (0.5, 0)],  # a single score
        4: [(1e6 + i, i % 2) for i in range(9)],
        5: [(-2.0, 0), (7.0, 0)],  # one class
    }
    rows = [(g, x, y) for g, part in groups.items() for x, y in part] + [(6, None, 1), (1, None, 0)]
    found = {r.model_id: r for r in calibration.fit_curves(
        spark.createDataFrame(rows, "model_id long, margin double, label int")).collect()}
    assert set(found) == set(groups)
    for g, part in groups.items():
        a, b = found[g].a, found[g].b
        p = sum(y for _, y in part)
        targets = [(p + 1) / (p + 2) if y else 1 / (len(part) - p + 2) for _, y in part]
        assert np.mean([1 / (1 + math.exp(-(a * x + b))) for x, _ in part]) == pytest.approx(np.mean(targets), abs=1e-8)
        spread = max(x for x, _ in part) - min(x for x, _ in part)
        centre = np.mean([x for x, _ in part])
        best = loss(a, b, part)
        for da in (-1e-3, 1e-3):
            if spread:
                assert loss(a + da / spread, b - da / spread * centre, part) > best
            assert loss(a, b + da, part) > best
    assert found[3].a == 0


def brute_shift(month: list, first: list) -> float | None:
    if not month or not first:
        return None
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    return max(abs(share(month, v) - share(first, v)) for v in {*month, *first})


def test_shift_with_ties_and_infinities(spark):
    rng = random.Random(2)
    values = [0.0, -0.0, 1.5, 1.5, float("inf"), float("-inf"), None, 3.0, 1e300, -7.25]
    rows = [(g, m, rng.choice(values[:5 + m * 2 % 6])) for g in "ab" for m in range(5) for _ in range(rng.randint(1, 40))]
    rows += [("c", 0, None), ("c", 1, 2.0), ("d", 0, 1.0), ("d", 1, None)]
    df = spark.createDataFrame(rows, "name string, month int, value double")
    first = df.groupBy("name").agg(F.min("month").alias("first_period"))
    got = {(r["name"], r["month"]): r["shift"] for r in largest_shift(df, ["name"], "month", "value", first).collect()}
    by = defaultdict(list)
    for g, m, v in rows:
        if v is not None:
            by[g, m].append(v)
    want = {(g, m): brute_shift(v, by.get((g, 0), [])) for (g, m), v in by.items()}
    assert got == pytest.approx(want)


def test_the_first_periods_values_are_not_repeated_for_the_others(spark, monkeypatch):
    """What is put in order grows with the distinct values, not with first period's values times periods."""
    rows = [(1, m, float(7 * v + m)) for m in range(6) for v in range(50)]
    df = spark.createDataFrame(rows, "model_id long, month int, value double")
    first = df.groupBy("model_id").agg(F.min("month").alias("first_period"))
    ordered, stored = [], ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda part: ordered.append(part.count()) or stored(part))
    got = {r["month"]: r["shift"] for r in largest_shift(df, ["model_id"], "month", "value", first).collect()}
    of = lambda month: [v for _, m, v in rows if m == month]
    assert got == pytest.approx({m: brute_shift(of(m), of(0)) for m in range(6)})
    assert ordered == [len(rows)]


def test_deciles_differ_by_one_row_at_most(spark):
    rng = random.Random(3)
    rows = [(m, i, rng.choice([0.1, 0.1 + 1e-12, 0.2, rng.random()])) for m, n in ((1, 47), (2, 3), (3, 10)) for i in range(n)]
    got = defaultdict(list)
    for r in monitoring.risk_deciles(spark.createDataFrame(rows, "model_id long, applicant_id long, margin double")).collect():
        got[r.model_id].append((r.applicant_id, r.decile))
    for m in (1, 2, 3):
        order = sorted((round(x, 9), i) for g, i, x in rows if g == m)
        assert sorted(got[m]) == sorted((i, 1 + 10 * r // len(order)) for r, (_, i) in enumerate(order))


def arm_of(applicant: int) -> str:
    return "model" if int(hashlib.md5(f"ab:42:{applicant}".encode()).hexdigest()[:8], 16) % 2 else "rules"


def test_arms_follow_their_own_system(spark):
    rng = random.Random(4)
    rows = [(1, i, rng.randint(0, 1), rng.choice([None, 100.0, 250.5]), rng.randint(0, 1), rng.randint(0, 1)) for i in range(300)]
    lone = next(i for i in range(99) if arm_of(i) == "model")
    rows += [(2, lone, 1, 10.0, 1, 1)]  # no row in the other arm
    rows += [(3, i, 0, 10.0, 1, 1) for i in range(20)]  # no defaults: the denominator is zero
    got = {(r.model_id, r.arm): r for r in monitoring.compare_arms(spark.createDataFrame(
        rows, "model_id long, applicant_id long, label int, loan_amount double, rules_approved int, model_approved int")).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for m, i, bad, amount, rules, model in rows:
        ok = model if arm_of(i) == "model" else rules
        part = want[m, arm_of(i)]
        for k, x in enumerate((1, ok, ok * bad, ok * (amount or 0), ok * bad * (amount or 0))):
            part[k] += x
    assert {k: [r.n, r.approved, r.approved_defaults, r.approved_amount, r.defaulted_amount] for k, r in got.items()} == want
    (_, a1, b1, *_), (_, a2, b2, *_) = want[1, "model"], want[1, "rules"]
    d = (b1 + b2) / (a1 + a2)
    assert got[1, "rules"].z == got[1, "model"].z == pytest.approx(
        (b1 / a1 - b2 / a2) / math.sqrt(d * (1 - d) * (1 / a1 + 1 / a2)))
    assert got[2, "model"].z is None and got[3, "rules"].z is None


def test_feature_drift_on_applications(spark):
    data = LoanData(spark, data_dir())
    values = defaultdict(lambda: defaultdict(list))
    joined = data.features.join(data.current.select("applicant_id", monitoring.month(F.col("applied_at")).alias("month")),
                                "applicant_id")
    for r in joined.collect():
        for f in FEATURES:
            values[f][r["month"]].append(r[f])
    got = {(r.feature, r["month"]): (r.n, r.missing_share, r["shift"])
           for r in monitoring.feature_drift_by_month(spark, data_dir()).collect()}
    want = {}
    for f, months in values.items():
        known = {m: [x for x in v if x is not None] for m, v in months.items()}
        for m, v in months.items():
            want[f, m] = (len(v), 1 - len(known[m]) / len(v), brute_shift(known[m], known[min(months)]))
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_reports_on_frozen_models(spark, tmp_path):
    """Score drift, alerts and the calibration report agree with the scores they are made from."""
    data = LoanData(spark, data_dir(), cut=True)
    months = {r.applicant_id: r["month"] for r in data.current.select(
        "applicant_id", monitoring.month(F.col("applied_at")).alias("month")).collect()}
    scores = defaultdict(list)
    for r in data.scores.collect():
        scores[r.model_id, months[r.applicant_id]].append((r.margin, r.hazard_ratio))
    drift = {(r.model_id, r["month"]): r for r in monitoring.score_drift(data).collect()}
    assert set(drift) == set(scores)
    first = min(months.values())
    for (model, month), rows in scores.items():
        r, hazards = drift[model, month], [h for _, h in rows]
        want = [len(rows), np.mean(hazards), *np.quantile(hazards, [0.1, 0.25, 0.5, 0.75, 0.9]),
                brute_shift([round(m, 9) for m, _ in rows], [round(m, 9) for m, _ in scores[model, first]])]
        assert [r.n, r.mean_hazard, r.p10, r.p25, r.p50, r.p75, r.p90, r["shift"]] == pytest.approx(want), (model, month)
    health = monitoring.monitor_models(spark, data_dir(), str(tmp_path / "alerts")).collect()
    assert {(r.model_id, r["month"]): r.score_shift for r in health} == pytest.approx({k: r["shift"] for k, r in drift.items()})
    behind = {(r.model_id, r["month"]) for r in health if r.alert}
    assert behind == {(r.model_id, r["month"]) for r in health if None not in (r.model_auc, r.rules_auc)
                      and r.model_auc < r.rules_auc}
    assert {(r.model_id, r["month"]) for r in spark.read.parquet(str(tmp_path / "alerts")).collect()} == behind
    report = defaultdict(list)
    for r in monitoring.calibration_report(spark, data_dir()).orderBy("decile").collect():
        report[r.model_id].append(r)
    for rows in report.values():
        assert max(r.n for r in rows) - min(r.n for r in rows) <= 1
        rates = [r.predicted_rate for r in rows]
        assert rates == sorted(rates) or rates == sorted(rates, reverse=True)
