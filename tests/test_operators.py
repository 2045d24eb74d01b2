"""Small inputs with known answers for features, survival, metrics and decisions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import approx, decisions, features, metrics, ranking
from riskloom.schema import FEED_SCHEMA

# Eight survival rows: (id, duration, event, risk), with gradient and Hessian at margin 0.
EIGHT = [(1, 30.0, 1, 0.9), (2, 30.0, 1, 0.5), (3, 30.0, 0, 0.5), (4, 60.0, 1, 0.7),
         (5, 90.0, 0, 0.2), (6, 120.0, 1, 0.3), (7, 180.0, 1, 0.4), (8, 180.0, 0, 0.1)]
GRAD = {1: -0.75, 2: -0.75, 3: 0.25, 4: -0.55, 5: 0.45, 6: -0.216667, 7: 0.283333, 8: 1.283333}
HESS = {1: 0.21875, 2: 0.21875, 3: 0.21875, 4: 0.37875, 5: 0.37875, 6: 0.600972, 7: 0.850972, 8: 0.850972}


@pytest.fixture(scope="module")
def eight(spark):
    return spark.createDataFrame(EIGHT, "applicant_id long, duration double, event int, risk double") \
        .withColumn("model_id", F.lit(1)).withColumn("margin", F.lit(0.0)) \
        .withColumn("employment_status", F.lit("employed"))


def brute_c(rows):
    pairs = conc = tied = 0
    for _, di, ei, ri in rows:
        if ei != 1:
            continue
        for _, dj, ej, rj in rows:
            if dj > di or (dj == di and ej == 0):
                pairs += 1
                conc += ri > rj
                tied += ri == rj
    return pairs, conc, tied


def test_auc_eight_rows(eight):
    assert metrics.roc_auc(eight, "event", "risk").first()["auc"] == pytest.approx(12.5 / 15)


def test_running_totals_over_several_stretches(spark):
    """Small partitions are not merged here, so that groups reach over several of them."""
    rows = [(g, float(v), v % 7) for g in ("a", "b", None) for v in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ranking.in_order(df, "g", "v").select("_part").distinct().count() > 3
        found = {(r["g"], r["v"]): r["n_below"] for r in ranking.ordered_cumsum(df, ["g"], "v", ["n"]).collect()}
        places = ranking.global_positions(df, ["g", "v"]).orderBy("_position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == {(g, v): sum(i % 7 for i in range(int(v))) for g, v, _ in rows}
    assert [r["_position"] for r in places] == list(range(1, 901))
    assert [(r["g"], r["v"]) for r in places] == sorted(((g, v) for g, v, _ in rows), key=lambda r: (r[0] or "", r[1]))


def test_smallest_rows_by_hash_with_ties(spark):
    rows = [(i, i % 2, (i * 7919 % 5) << 14) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, s int, h long")
    quotas = spark.createDataFrame([(0, 37), (1, 0)], "s int, quota long")
    taken = {r["id"] for r in ranking.take_smallest(df, ["s"], "h", "id", quotas).where("_selected").collect()}
    assert taken == {i for _, i in sorted((h, i) for i, s, h in rows if s == 0)[:37]}


def test_histogram_auc_keeps_infinite_risks(spark):
    rows = [(1, 1, float("inf")), (1, 0, 0.5), (1, 1, 0.7), (1, 0, float("-inf"))]
    r = approx.histogram_auc(spark.createDataFrame(rows, "m int, y int, r double"), "y", "r", ["m"]).first()
    assert (r["p"], r["q"], r["auc"]) == (2, 2, 1.0)


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, risk double")
    assert metrics.roc_auc(df, "label", "risk").first()["auc"] is None


@pytest.mark.parametrize("k,threshold,approved", [(0, 0.1, 1), (3, 0.3625, 3), (5, 0.5, 6), (8, 0.9, 8)])
def test_matched_threshold_eight_rows(spark, eight, k, threshold, approved):
    ranked = eight.withColumn("rules_approved", F.when(F.col("applicant_id") <= k, 1).otherwise(0)) \
        .withColumnRenamed("risk", "hazard_ratio")
    r = decisions.matched_threshold(ranked).first()
    assert r["threshold"] == pytest.approx(threshold) and r["approved"] == approved


def _feed_row(**values):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(applicant_id=1, stated_monthly_income=1000.0, documented_monthly_income=1000.0,
               loan_amount=500.0, bank_ending_balance=10.0, monthly_withdrawals=1.0, monthly_deposits=2.0)
    row.update(values)
    return row


@pytest.mark.parametrize("stated,documented,flag,ratio", [
    (850, 1000, 0, 1.0), (1100, 1000, 0, 1.0), (849, 1000, 0, 0.849), (1101, 1000, 0, 1.101),
    (3000, 1000, 0, 3.0), (1000, None, 1, None), (1000, 0, 0, None), (0, 1000, 0, 0.0)])
def test_income_ratio_edges(spark, stated, documented, flag, ratio):
    df = spark.createDataFrame([_feed_row(stated_monthly_income=float(stated),
                                          documented_monthly_income=None if documented is None else float(documented))],
                               FEED_SCHEMA)
    r = features.with_features(df).first()
    assert r["missing_docs_flag"] == flag
    assert (r["income_discrepancy_ratio"] is None) if ratio is None else r["income_discrepancy_ratio"] == pytest.approx(ratio)


def test_guarded_ratios_and_nulls(spark):
    rows = [_feed_row(applicant_id=1, monthly_deposits=0.0, monthly_withdrawals=5.0),
            _feed_row(applicant_id=2, monthly_deposits=0.0, monthly_withdrawals=0.0),
            _feed_row(applicant_id=3, bank_ending_balance=-4.0, loan_amount=0.0),
            _feed_row(applicant_id=4, employment_status=None, actual_outcome=None, rule_based_decision=None)]
    out = {r["applicant_id"]: r for r in features.with_features(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert out[1]["dti_ratio"] == math.inf and out[2]["dti_ratio"] is None
    assert out[3]["balance_to_loan_ratio"] == -math.inf
    assert (out[4]["employment_status_employed"], out[4]["employment_status_self_employed"],
            out[4]["employment_status_unemployed"]) == (0, 0, 0)
    labels = {r["applicant_id"]: r for r in features.with_survival_labels(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert labels[4]["duration"] is None and labels[4]["event"] == 0
    preds = {r["applicant_id"]: r for r in decisions.baseline_predictions(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert (preds[4]["pred_listed"], preds[4]["pred_not_approved"]) == (0, 1)
