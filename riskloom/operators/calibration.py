"""Scores turned into probabilities by a logistic curve fitted on the cluster (Platt scaling)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored

MOST_PASSES = 60
#: The slope of the loss at which a fit counts as found, per row.
FLAT = 1e-13
LEAST_PROBABILITY = 2.0 ** -53


@dataclass
class Curve:
    """One group's curve over centred and scaled scores, and the Newton step that led to it."""

    centre: float
    scale: float
    fixed_slope: bool
    slope: float = 0.0
    level: float = 0.0
    step: tuple[float, float] = (0.0, 0.0)
    loss: float = float("inf")
    done: bool = False

    def move(self, loss: float, gs: float, gl: float, hss: float, hsl: float, hll: float) -> None:
        """Take the next Newton step, or half of the last one back if it made the loss larger."""
        if loss > self.loss * (1 + 1e-12):
            self.step = (self.step[0] / 2, self.step[1] / 2)
            self.slope, self.level = self.slope - self.step[0], self.level - self.step[1]
            self.done = max(map(abs, self.step)) < 1e-15
            return
        self.loss = loss
        if max(abs(gl), 0.0 if self.fixed_slope else abs(gs)) < FLAT:
            self.done = True
            return
        det = hss * hll - hsl * hsl
        self.step = (0.0, -gl / hll) if self.fixed_slope or det <= 0 else \
            ((hsl * gl - hll * gs) / det, (hsl * gs - hss * gl) / det)
        self.slope, self.level = self.slope + self.step[0], self.level + self.step[1]


def fit_curves(rows: DataFrame, by: str = "model_id", score: str = "margin", label: str = "label") -> DataFrame:
    """``by, a, b`` such that ``1 / (1 + exp(-(a * score + b)))`` is the probability of ``label`` = 1.

    With p positive and q other rows, the targets are (p + 1) / (p + 2) and
    1 / (q + 2), which keeps a and b finite even where a score separates the
    labels.  Rows without a score are left out, a group without rows has no
    curve, and a group with a single score has a = 0.

    Rows are reduced to counts per distinct score.  Each Newton step is one
    aggregate over them, for all groups at once; the driver sees six sums per group.
    """
    counts = stored(rows.where(F.col(score).isNotNull()).groupBy(by, F.col(score).alias("_x")).agg(
        F.sum(F.col(label).cast("long")).alias("_p"), F.sum(1 - F.col(label).cast("long")).alias("_q")))
    weight = F.col("_p") + F.col("_q")
    groups = counts.groupBy(by).agg(
        F.sum("_p").alias("p"), F.sum("_q").alias("q"), F.min("_x").alias("low"), F.max("_x").alias("high"),
        (F.sum(F.col("_x") * weight) / F.sum(weight)).alias("mean")).collect()
    curves = {g[by]: Curve(g["mean"], (g["high"] - g["low"]) / 4 or 1.0, g["low"] == g["high"]) for g in groups}
    targets = {g[by]: ((g["p"] + 1) / (g["p"] + 2), 1 / (g["q"] + 2)) for g in groups}
    spark, key = rows.sparkSession, counts.schema[by].dataType.simpleString()
    for _ in range(MOST_PASSES):
        open_curves = [(k, c.centre, c.scale, c.slope, c.level, *targets[k]) for k, c in curves.items() if not c.done]
        if not open_curves:
            break
        # One row per group.
        table = spark.createDataFrame(open_curves, f"`{by}` {key}, _c double, _s double, _a double, _b double, "
                                                   "_t1 double, _t0 double")
        for row in _sums(counts.join(F.broadcast(table), by), by).collect():
            curves[row[by]].move(*row[1:])
    return spark.createDataFrame(
        [(k, c.slope / c.scale, c.level - c.slope * c.centre / c.scale) for k, c in curves.items()],
        f"`{by}` {key}, a double, b double")


def _sums(rows: DataFrame, by: str) -> DataFrame:
    """Mean loss, gradient and Hessian of every group's curve."""
    z = (F.col("_x") - F.col("_c")) / F.col("_s")
    rows = rows.withColumn("_z", z).withColumn("_u", F.col("_a") * F.col("_z") + F.col("_b"))
    p = 1 / (1 + F.exp(-F.col("_u")))
    target = F.col("_p") * F.col("_t1") + F.col("_q") * F.col("_t0")
    n = F.col("_p") + F.col("_q")
    loss = n * (F.log1p(F.exp(-F.abs("_u"))) + F.greatest("_u", F.lit(0.0))) - target * F.col("_u")
    miss, bend = n * p - target, n * p * (1 - p)
    parts = [loss, miss * F.col("_z"), miss, bend * F.col("_z") * F.col("_z"), bend * F.col("_z"), bend]
    return rows.groupBy(by).agg(*[(F.sum(x) / F.sum(n)).alias(f"_m{i}") for i, x in enumerate(parts)])


def probability(score: Column, a: Column, b: Column) -> Column:
    """The curve's value, kept off 0 and 1 where rounding would reach them."""
    value = 1 / (1 + F.exp(-(a * score + b)))
    return F.least(F.greatest(value, F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY))
