"""Approximate aggregates for when exact ordering is too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTOGRAM_BINS = 1 << 16


def histogram_auc(df: DataFrame, label: str, risk: str, by: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """ROC AUC from an equal-width histogram of risk per group.

    Per group the exact min and max give ``bins`` equal-width bins; each row
    maps to its bin in O(1), label counts per (group, bin) come from one
    partial aggregate, and the AUC runs over at most ``bins`` rows per
    group.  Equal risks always share a bin, so ties are exact; only distinct
    risks inside one bin are counted as half, which bounds the error by half
    the share of such pairs.  Infinite risks have a bin of their own at either
    end.  Returns ``by, p, q, auc`` with exact p and q.
    """
    rows = df.filter(F.col(risk).isNotNull())
    finite = F.when(F.abs(risk) < float("inf"), F.col(risk))
    ranges = rows.groupBy(*by).agg(F.min(finite).alias("_lo"), F.max(finite).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = rows.join(F.broadcast(ranges), by).select(
        *by, F.col(label).alias("_y"),
        F.when(F.col(risk) == float("-inf"), F.lit(-1)).when(F.col(risk) >= float("inf"), F.lit(bins))
        .when(width > 0, F.least(F.floor((F.col(risk) - F.col("_lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int").alias("_bin"))
    counts = binned.groupBy(*by, "_bin").agg(F.sum("_y").alias("_p"), F.sum(1 - F.col("_y")).alias("_q"))
    # At most `bins` + 2 rows per group: the window's input is bounded by the bin count.
    below = F.coalesce(F.sum("_q").over(Window.partitionBy(*by).orderBy("_bin")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    num = counts.withColumn("_qb", below).groupBy(*by).agg(
        F.sum("_p").alias("p"), F.sum("_q").alias("q"),
        F.sum(F.col("_p") * (F.col("_qb") + F.col("_q") / 2.0)).alias("_num"))
    auc = F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("_num") / (F.col("p").cast("double") * F.col("q")))
    return num.select(*by, F.col("p").cast("bigint").alias("p"), F.col("q").cast("bigint").alias("q"),
                      auc.alias("auc"))
