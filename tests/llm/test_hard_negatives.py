"""Mined hard negatives against a plain loop over all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank string"


def brute_force(rows: list[tuple], every: int) -> set[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:5]:
            fit = [i for i in order if whole[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:10], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around four centres, with repeated and odd ones."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    out = []
    for i in range(400):
        centre = rng.randrange(4)
        # Halves make the products exact in single precision, and many of them equal.
        vector = [round(2 * (x + rng.gauss(0, 0.7))) / 2 for x in centres[centre]]
        out.append((i - 20, centre if rng.random() < 0.8 else rng.randrange(4), vector, "x"))
    odd = [None, [1.0, None, 2.0, 0.0, 0.0, 1.0], [1.0, float("nan")] + [0.0] * 4, [float("inf")] + [1.0] * 5, [], [2.5]]
    out += [(400 + 10 * i, 1, v, None) for i, v in enumerate(odd)]
    return out + [(None, 1, [1.0] * 6, None), (500, None, [1.0] * 6, None), (510, 9, [1.0] * 6, None)]


@pytest.mark.parametrize("wave", [hard_negatives.WAVE_VALUES, 60])
def test_equals_a_loop_over_all_rows(spark, monkeypatch, rows, wave):
    """With a small wave, the anchors take several passes."""
    monkeypatch.setattr(hard_negatives, "WAVE_VALUES", wave)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, F.col("id") % 10 == 0).collect()
    want = brute_force(rows, 10)
    assert len(got) == len(want) > 500
    assert set(map(tuple, got)) == want


def test_large_components_keep_exact_scores(spark):
    rows = [(i, i % 2, [1e6 * (i % 7 + 1), float(i)], None) for i in range(80)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert set(map(tuple, got)) == brute_force(rows, 10) and len(got) > 100


def test_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(0, 1, [1.0], None)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.col("id") % 10 == 0).collect() == []
