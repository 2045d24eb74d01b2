"""A default-risk model trained so that every group is approved at the same rate.

The model is a logistic regression whose groups have levels of their own.
These are not free: in every round of training, each group's level is set so
that the wanted share of its rows scores below the one threshold, and the
other weights then take a Newton step on the loss that results.  The weights
therefore settle where they predict defaults best under equal approval rates,
instead of being trained freely and corrected afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import ship_library_with_tasks, stored

ROUNDS = 12
RIDGE = 1.0
#: Rank error of the groups' levels: one row in so many.
RANK_ACCURACY = 100_000
THRESHOLD = 0.0


@dataclass
class FairModel:
    """Weights over scaled inputs and a level per group; a score up to THRESHOLD is approved."""

    features: list[str]
    group: str
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the features, then of their absence
    levels: dict[str | None, float]

    def inputs(self) -> list[Column]:
        """Features on a signed log scale, centred, 0 if missing; then 1 for each missing one."""
        values = [_signed_log(f) for f in self.features]
        scaled = [F.coalesce((v - float(c)) / float(s), F.lit(0.0)) for v, c, s in zip(values, self.centre, self.scale)]
        return scaled + [v.isNull().cast("double") for v in values]

    def score(self) -> Column:
        """The risk score; a group that wasn't in the training rows gets the mean level."""
        total = F.lit(0.0)
        for weight, x in zip(self.weights, self.inputs()):
            if weight:
                total = total + float(weight) * x
        level = F.lit(float(np.mean(list(self.levels.values()) or [0.0])))
        for name, value in self.levels.items():
            level = F.when(F.col(self.group).eqNullSafe(name), F.lit(float(value))).otherwise(level)
        return total + level

    def approves(self) -> Column:
        return self.score() <= THRESHOLD

    def table(self, spark) -> DataFrame:
        """The model as rows: ``part, name, weight, centre, scale``."""
        k = len(self.features)
        rows = [("feature", f, float(self.weights[i]), float(self.centre[i]), float(self.scale[i]))
                for i, f in enumerate(self.features)]
        rows += [("missing", f, float(self.weights[k + i]), None, None) for i, f in enumerate(self.features)]
        rows += [("level", name, float(v), None, None) for name, v in self.levels.items()]
        return spark.createDataFrame(rows + [("threshold", None, THRESHOLD, None, None)],
                                     "part string, name string, weight double, centre double, scale double")


def _signed_log(feature: str) -> Column:
    """sign(x) * log(1 + |x|), which infinite ratios reach at the largest double."""
    x = F.col(feature).cast("double")
    return F.signum(x) * F.log1p(F.least(F.abs(x), F.lit(1.7e308)))


def fit_fair_model(rows: DataFrame, features: list[str], group: str, label: str, share: float,
                   rounds: int = ROUNDS) -> FairModel:
    """Train on ``rows`` so that each ``group`` has about ``share`` of its rows approved.

    ``label`` is 1 for a default.  Missing features are allowed, and NULL is a
    group like any other.  A round takes two aggregates over the stored rows:
    a quantile sketch per group, and the sums of gradient and Hessian.
    """
    stats = rows.agg(*[f(_signed_log(c)).alias(f"{n}{i}") for i, c in enumerate(features)
                       for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    centre = np.array([stats[f"m{i}"] or 0.0 for i in range(len(features))])
    scale = np.array([stats[f"s{i}"] or 1.0 for i in range(len(features))])
    model = FairModel(features, group, centre, scale, np.zeros(2 * len(features)), {})
    names = [f"x{i}" for i in range(2 * len(features))]
    table = stored(rows.select(F.col(group).alias("group"), F.col(label).cast("double").alias("label"),
                               *[x.alias(n) for n, x in zip(names, model.inputs())]))
    constant = 0.0
    for _ in range(rounds):
        model.levels = _levels(table, names, model, share)
        step = _newton_step(table, names, model, constant)
        model.weights, constant = model.weights - step[:-1], constant - step[-1]
    model.levels = _levels(table, names, model, share)
    return model


def _levels(table: DataFrame, names: list[str], model: FairModel, share: float) -> dict[str | None, float]:
    """The level at which ``share`` of each group's rows score up to the threshold."""
    risk = sum((float(w) * F.col(n) for n, w in zip(names, model.weights) if w), F.lit(0.0))
    # One row per group.
    cuts = table.groupBy("group").agg(F.percentile_approx(risk, float(share), RANK_ACCURACY).alias("cut")).collect()
    return {r["group"]: THRESHOLD - r["cut"] for r in cuts}


def _newton_step(table: DataFrame, names: list[str], model: FairModel, constant: float) -> np.ndarray:
    """The step of weights and common constant on the logistic loss, with the groups' levels held."""
    ship_library_with_tasks()
    weights, levels = model.weights, model.levels

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights) + 2, len(weights) + 1))
        for batch in batches:
            x = np.column_stack([*[batch.column(n).to_numpy() for n in names], np.ones(batch.num_rows)])
            level = np.array([levels[g] for g in batch.column("group").to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(x[:, :-1] @ weights + level + constant, -500, 500)))
            total[0] += x.T @ (p - batch.column("label").to_numpy())
            total[1:] += (x * (p * (1 - p))[:, None]).T @ x
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    # Sums of a fixed size, whatever the number of rows.
    added = table.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((len(weights) + 2, len(weights) + 1))
    total.ravel()[added["place"].to_numpy()] = added["value"].to_numpy()
    ridge = np.full(len(weights) + 1, RIDGE)
    ridge[-1] = 1e-9
    return np.linalg.solve(total[1:] + np.diag(ridge), total[0] + ridge * np.append(weights, 0.0))
