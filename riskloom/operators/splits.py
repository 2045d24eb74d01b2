"""Reproducible splits: the stratified holdout, the tuning split and folds.

Every split is a pure function of ``applicant_id`` and a salt, through the
keyed hash, so it does not change with partitioning, file order or cluster
size.  Sizes are exact: quotas are computed from counts, and membership is
decided by the ordering helpers in :mod:`riskloom.operators.ranking`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import is_default
from riskloom.functions.hashing import keyed_hash
from riskloom.operators.ranking import global_positions, take_smallest
from riskloom.schema import SEED
from riskloom.session import stored


def largest_remainder(total: int, sizes: dict, order: list) -> dict:
    """Share ``total`` among strata in proportion to ``sizes``.

    Each stratum gets floor(total * n_s / n); the leftover go one each to the
    largest fractional parts, ties in ``order``.
    """
    n = sum(sizes.values())
    if n == 0:
        return {s: 0 for s in sizes}
    # Integer arithmetic: floor and remainder of total * n_s / n, exactly.
    quota = {s: (total * sizes[s]) // n for s in sizes}
    remainder = {s: (total * sizes[s]) % n for s in sizes}
    left = total - sum(quota.values())
    rank = sorted(sizes, key=lambda s: (-remainder[s], order.index(s)))
    for s in rank[:left]:
        quota[s] += 1
    return quota


def canonical_split(current: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """80/20 holdout over all current applications, stratified on default.

    Test size is ceil(test_size * n), shared among the two strata by largest
    remainder (the defaulted stratum first on a tie).  Within a stratum the
    test rows are those with the smallest (H('split:<seed>', id), id).
    Returns ``applicant_id, defaulted, split``.
    """
    rows = stored(current.select("applicant_id", is_default(F.col("actual_outcome")).alias("defaulted"),
                                 keyed_hash(f"split:{seed}", "applicant_id").alias("_h")))
    # Strata counts are two numbers; the quota arithmetic runs on the driver.
    sizes = {r["defaulted"]: r["n"] for r in rows.groupBy("defaulted").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    quotas = largest_remainder(math.ceil(test_size * n), sizes, order=[1, 0])
    spark = current.sparkSession
    quota_df = spark.createDataFrame([(int(k), int(v)) for k, v in quotas.items()] or [(0, 0)],
                                     "defaulted int, quota bigint")
    flagged = take_smallest(rows, ["defaulted"], "_h", "applicant_id", quota_df)
    return flagged.select("applicant_id", "defaulted",
                          F.when(F.col("_selected"), "test").otherwise("train").alias("split"))


def validation_split(split: DataFrame, valid_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Unstratified tuning split of the train rows: 'fit', 'validation', 'test'.

    The ceil(valid_size * m) train rows with the smallest
    (H('valid:<seed>', id), id) become 'validation'.
    """
    train = stored(split.filter(F.col("split") == "train").select(
        "applicant_id", keyed_hash(f"valid:{seed}", "applicant_id").alias("_h"), F.lit(0).alias("_s")))
    m = train.count()
    spark = split.sparkSession
    quota_df = spark.createDataFrame([(0, int(math.ceil(valid_size * m)))], "_s int, quota bigint")
    flagged = take_smallest(train, ["_s"], "_h", "applicant_id", quota_df)
    roles = flagged.select("applicant_id",
                           F.when(F.col("_selected"), "validation").otherwise("fit").alias("role"))
    test = split.filter(F.col("split") == "test").select("applicant_id", F.lit("test").alias("role"))
    return roles.unionByName(test)


def stratified_folds(current: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Shuffled folds stratified on default, over all current applications.

    Rows in the order (defaulted, H('fold:<seed>', id), id) at 1-based
    position r get fold (r - 1) mod k, so fold sizes differ by at most one
    within each stratum.
    """
    rows = current.select("applicant_id", is_default(F.col("actual_outcome")).alias("defaulted"),
                          keyed_hash(f"fold:{seed}", "applicant_id").alias("_h"))
    ranked = global_positions(rows, ["defaulted", "_h", "applicant_id"])
    return ranked.select("applicant_id", "defaulted",
                         F.pmod(F.col("_position") - 1, F.lit(k)).cast("int").alias("fold"))
