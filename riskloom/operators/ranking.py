"""Exact ordering at scale: ranks, running totals and order statistics.

A window partitioned by a low-cardinality key (a binary label, one model)
runs in as many tasks as there are keys and sorts each key's rows in one
task.  The helpers here spread the order over the cluster instead:

* Positions and running totals range-partition the rows by the whole order,
  so every partition is one stretch of it and of about equal size.  A small
  table of the partitions' totals gives each stretch its offset, and windows
  run inside a stretch only.
* The smallest rows by a hash are found by narrowing down the last one taken:
  first by the hash's upper half, then by its lower half, then by the tie
  breaker.  Each step counts at most 65,536 values per stratum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import HASH_BITS
from riskloom.session import stored

BEFORE = (Window.unboundedPreceding, -1)


def same_keys(left: list[str], right: list[str]) -> Column:
    """Whether two lists of columns agree, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right)], F.lit(True))


def _last_taken(rows: DataFrame, strata: list[str], key: str, wanted: DataFrame) -> DataFrame:
    """Per stratum the ``key`` at which the running count reaches ``quota``, and what it must still give."""
    counts = rows.groupBy(*strata, key).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(*strata).orderBy(key).rowsBetween(*BEFORE)), F.lit(0))
    # One row per stratum: broadcast.
    return counts.withColumn("_before", before).join(F.broadcast(wanted), strata) \
        .where("_before < quota and quota <= _before + _n") \
        .select(*strata, key, (F.col("quota") - F.col("_before")).alias("quota"))


def take_smallest(df: DataFrame, strata: list[str], hash_col: str, tie_col: str,
                  quotas: DataFrame, flag: str = "_selected") -> DataFrame:
    """Flag, per stratum, the ``quota`` rows with the smallest ``(hash, tie)``.

    ``quotas`` has the ``strata`` columns and ``quota``, at most the stratum's
    size.  The rows themselves are never moved or sorted.  ``df`` is read four
    times, so it should be a stored, narrow frame.
    """
    rows = df.withColumn("_high", F.shiftright(hash_col, HASH_BITS // 2))
    last = _last_taken(rows, strata, "_high", quotas)
    rows_at = rows.join(F.broadcast(last.drop("quota")), [*strata, "_high"])
    last = _last_taken(rows_at, strata, hash_col, last.drop("_high"))
    rows_at = df.join(F.broadcast(last.drop("quota")), [*strata, hash_col])
    ties = _last_taken(rows_at, strata, tie_col, last.drop(hash_col))
    last = last.drop("quota").join(ties.drop("quota"), strata) \
        .select(*strata, F.struct(hash_col, tie_col).alias("_last"))
    taken = F.coalesce(F.struct(hash_col, tie_col) <= F.col("_last"), F.lit(False))
    return df.join(F.broadcast(last), strata, "left").withColumn(flag, taken).drop("_last")


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` stored in stretches of the given order, numbered in ``_part``.

    Range bounds come from a sample, which only affects the balance.  The
    frame is stored so that all its readers see the same stretches.
    """
    return stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))


def global_positions(df: DataFrame, order: list[str], out: str = "_position") -> DataFrame:
    """1-based position of every row in the given order."""
    rows = in_order(df, *order)
    # One row per partition.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*BEFORE)), F.lit(0))
    offsets = rows.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", before.alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return rows.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_offset") + place).drop("_part", "_offset")


def ordered_cumsum(df: DataFrame, groups: list[str], order_col: str, sums: list[str],
                   suffix: str = "_below") -> DataFrame:
    """Add ``<col>_below``: the total of each ``sums`` column over the rows of
    the same group with a strictly smaller ``order_col``.

    Rows must be distinct on ``groups + [order_col]`` (aggregate first).
    """
    rows = in_order(df, *groups, order_col)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(*BEFORE)
    keys = [*groups, "_part"]
    # A group has one row here for each partition that it reaches into.
    offsets = rows.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums]).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums])
    rows = rows.join(offsets, same_keys(keys, [f"_k_{k}" for k in keys]))
    inner = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(*BEFORE)
    below = [(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0))).alias(f"{c}{suffix}") for c in sums]
    return rows.select(*df.columns, *below)


def order_statistics(counts: DataFrame, groups: list[str], value_col: str, count_col: str,
                     positions: DataFrame, position_col: str = "position") -> DataFrame:
    """Values at 0-based positions of each group's sorted multiset.

    ``counts`` holds distinct ``(groups, value)`` with their multiplicity;
    ``positions`` holds ``groups`` plus any extra key columns and
    ``position_col``.  Returns the ``positions`` rows with ``value_col``.
    """
    cum = ordered_cumsum(counts, groups, value_col, [count_col])
    below = f"{count_col}_below"
    renamed = positions.select(*[F.col(c).alias(f"_w_{c}") for c in positions.columns])
    cond = [F.col(g) == F.col(f"_w_{g}") for g in groups] + [
        F.col(below) <= F.col(f"_w_{position_col}"),
        F.col(f"_w_{position_col}") < F.col(below) + F.col(count_col)]
    # positions is tiny (groups x requested positions): broadcast it.
    joined = cum.join(F.broadcast(renamed), cond, "inner")
    return joined.select(*[F.col(f"_w_{c}").alias(c) for c in positions.columns], F.col(value_col))


def exact_quantiles(values: DataFrame, groups: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p (n - 1)) per group: ``groups, p, n, quantile``."""
    counts = stored(values.groupBy(*groups, value_col).agg(F.count("*").alias("_cnt")))
    wanted = counts.groupBy(*groups).agg(F.sum("_cnt").alias("n")) \
        .select(*groups, "n", F.explode(F.array(*map(F.lit, probs))).alias("p"))
    pos = F.col("p") * (F.col("n") - 1)
    wanted = wanted.select(*groups, "p", "n", pos.alias("_pos"),
                           F.floor(pos).cast("bigint").alias("_lo"), F.ceil(pos).cast("bigint").alias("_hi"))
    both = wanted.select(*groups, "p", F.explode(F.array("_lo", "_hi")).alias("position")).distinct()
    picked = stored(order_statistics(counts, groups, value_col, "_cnt", both))
    lo = picked.select(*groups, "p", F.col("position").alias("_lo"), F.col(value_col).alias("_x_lo"))
    hi = picked.select(*groups, "p", F.col("position").alias("_hi"), F.col(value_col).alias("_x_hi"))
    out = wanted.join(lo, groups + ["p", "_lo"]).join(hi, groups + ["p", "_hi"])
    q = F.col("_x_lo") + (F.col("_pos") - F.col("_lo")) * (F.col("_x_hi") - F.col("_x_lo"))
    return out.select(*groups, "p", "n", F.when(F.col("_lo") == F.col("_hi"), F.col("_x_lo"))
                      .otherwise(q).alias("quantile"))
