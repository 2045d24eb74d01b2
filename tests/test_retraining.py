"""Training under equal approval rates, and models that only know the past."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from riskloom.operators.fair_training import fit_fair_model
from riskloom.sources.models import load_models
from tests.conftest import data_dir


def test_groups_are_approved_alike(spark):
    """One group defaults far more often; its applicants are still approved as often as the others'."""
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        group = rng.choice(["a", "a", "b", None])
        income, noise = rng.gauss(2 if group == "b" else 4, 1), rng.gauss(0, 1)
        risk = 1.5 - income + (0.8 if group == "b" else 0)
        missing = rng.random() < 0.1
        rows.append((group, None if missing else income, rng.choice([noise, float("inf"), 0.0]), int(rng.gauss(risk, 1) > 0)))
    df = spark.createDataFrame(rows, "grp string, income double, noise double, bad int")
    model = fit_fair_model(df, ["income", "noise"], "grp", "bad", 0.6)
    got = {r.grp: r for r in df.groupBy("grp").agg(
        F.avg(model.approves().cast("double")).alias("rate"), F.avg("bad").alias("bad"),
        F.avg(F.when(model.approves(), F.col("bad"))).alias("approved_bad")).collect()}
    assert {g: r.rate for g, r in got.items()} == pytest.approx({"a": 0.6, "b": 0.6, None: 0.6}, abs=0.01)
    assert got["b"].bad > 3 * got["a"].bad
    assert all(r.approved_bad < 0.8 * r.bad for r in got.values())
