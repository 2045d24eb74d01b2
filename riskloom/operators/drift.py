"""How far distributions move over time: the largest gap between two distribution functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import in_order


def largest_shift(rows: DataFrame, by: list[str], period: str, value: str, first: DataFrame) -> DataFrame:
    """``by, period, shift``: the Kolmogorov-Smirnov distance of each period's values from the first period's.

    ``first`` names each group's first period (``by, first_period``).  NULL
    values are left out; a group's period without any other has no row, and
    ``shift`` is NULL if the first period has none.  Infinities are ordinary
    values and -0.0 equals 0.0.

    Rows are reduced to counts per distinct value, which are ordered once for
    all periods.  Between two values of a period only the first period's share
    grows, so the gap is largest at one of the period's own values or just
    below it.  Running sums start anew in each stretch of the order, so no
    group is sorted in one task.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, period, (F.col(value) + F.lit(0.0)).alias("_v")) \
        .agg(F.count("*").alias("_own"))
    # One row per group: broadcast.
    base = F.when(F.col(period) == F.col("first_period"), F.col("_own")).otherwise(0)
    counts = in_order(counts.join(F.broadcast(first), by, "left").withColumn("_base", base).drop("first_period"), *by, "_v")
    keys = [*by, period]
    group, own = Window.partitionBy(*by), Window.partitionBy(*keys)
    earlier = (Window.unboundedPreceding, -1)
    total = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0))
    stretches = counts.groupBy(*keys, "_part").agg(F.sum("_own").alias("_n"), F.sum("_base").alias("_b")).select(
        *keys, "_part", total("_n", own).alias("_own_total"), total("_b", group).alias("_base_total"),
        total("_n", own.orderBy("_part").rowsBetween(*earlier)).alias("_own_before"),
        total("_b", group.orderBy("_part").rangeBetween(*earlier)).alias("_base_before"))
    here = Window.partitionBy(*by, "_part").orderBy("_v")
    upto, same = (Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.currentRow)
    running = counts.select(
        *keys, "_part", "_own", F.sum("_base").over(here.rangeBetween(*same)).alias("_base"),
        F.sum("_base").over(here.rangeBetween(*upto)).alias("_base_upto"),
        F.sum("_own").over(Window.partitionBy(*by, "_part", period).orderBy("_v").rowsBetween(*upto)).alias("_own_upto"))
    share = lambda c, less: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_upto") - less, F.col(f"{c}_total"))
    gap = lambda *less: F.abs(share("_own", less[0]) - share("_base", less[1]))
    # One row per group, period and stretch: broadcast.
    return running.join(F.broadcast(stretches), [*keys, "_part"]).groupBy(*keys).agg(
        F.max(F.greatest(gap(F.lit(0), F.lit(0)), gap(F.col("_own"), F.col("_base")))).alias("shift"))
