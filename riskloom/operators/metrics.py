"""Classification metrics as aggregates: confusion counts, rates and exact AUC.

The positive class is "defaulted", predicted by a denial.  Every metric
takes grouping columns, so the same code serves overall, per-group,
per-fold and per-model results in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import safe_rate
from riskloom.operators.ranking import ordered_cumsum, same_keys
from riskloom.session import stored


def confusion_aggs(label: Column, pred: Column, prefix: str = "") -> list[Column]:
    """TN, FP, FN, TP as four conditional counts of one aggregate."""
    return [
        F.count_if((label == 0) & (pred == 0)).alias(f"{prefix}tn"),
        F.count_if((label == 0) & (pred == 1)).alias(f"{prefix}fp"),
        F.count_if((label == 1) & (pred == 0)).alias(f"{prefix}fn"),
        F.count_if((label == 1) & (pred == 1)).alias(f"{prefix}tp"),
    ]


def rate_columns(prefix: str = "", out_prefix: str = "") -> dict[str, Column]:
    """precision, recall, f1, fpr, fnr from confusion counts; 0.0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(f"{prefix}{c}") for c in ("tn", "fp", "fn", "tp"))
    return {
        f"{out_prefix}precision": safe_rate(tp, tp + fp),
        f"{out_prefix}recall": safe_rate(tp, tp + fn),
        f"{out_prefix}f1": safe_rate(2 * tp, 2 * tp + fp + fn),
        f"{out_prefix}fpr": safe_rate(fp, fp + tn),
        f"{out_prefix}fnr": safe_rate(fn, fn + tp),
    }


def confusion_report(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """Confusion counts and rates per group (one partial + final hash aggregate)."""
    by = by or []
    counts = df.groupBy(*by).agg(*confusion_aggs(F.col(label), F.col(pred)))
    rates = rate_columns()
    return counts.select(*by, "tn", "fp", "fn", "tp", *[c.alias(n) for n, c in rates.items()])


def roc_auc(df: DataFrame, label: str, risk: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: P(risk of a positive > risk of a negative), ties one half.

    Rows with a NULL risk are left out; a group without any other has counts 0.  Counts are first reduced to one row
    per distinct (group, risk); the negatives below each risk come from a
    distributed running sum, so no pair is ever formed.  Returns ``by, p, q,
    auc`` with a NULL auc when a class is absent.
    """
    by = by or []
    counts = stored(df.groupBy(*by, risk).agg(
        F.sum(F.col(label).cast("long")).alias("_p"), F.sum((1 - F.col(label)).cast("long")).alias("_q")))
    groups = counts.select(*by).distinct() if by else None
    cum = ordered_cumsum(counts.filter(F.col(risk).isNotNull()), by, risk, ["_q"])
    num = F.sum(F.col("_p") * (F.col("_q_below") + F.col("_q") / 2.0))
    out = cum.groupBy(*by).agg(F.sum("_p").alias("p"), F.sum("_q").alias("q"), num.alias("_num"))
    if by:
        found = out.select(*[F.col(c).alias(f"_{c}") for c in by], "p", "q", "_num")
        out = groups.join(found, same_keys(by, [f"_{c}" for c in by]), "left").select(
            *by, F.coalesce("p", F.lit(0)).alias("p"), F.coalesce("q", F.lit(0)).alias("q"), "_num")
    auc = F.when((F.col("p") > 0) & (F.col("q") > 0),
                 F.col("_num") / (F.col("p").cast("double") * F.col("q")))
    return out.select(*by, F.col("p").cast("bigint").alias("p"), F.col("q").cast("bigint").alias("q"),
                      auc.alias("auc"))
