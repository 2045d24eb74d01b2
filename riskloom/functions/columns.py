"""Scalar column rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^\s+|\s+$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _trim_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, _WS, ""))


def normalise_category(c: Column, levels: list[str], employment: bool = False) -> Column:
    """Trim outer white space, lower-case, and map unknown values to NULL.

    For employment status a '-' or ' ' reads as '_' ("self-employed" and
    "self employed" both become "self_employed").
    """
    v = _trim_lower(c)
    if employment:
        v = F.translate(v, "- ", "__")
    return F.when(v.isin(*levels), v)


def normalise_state(c: Column) -> Column:
    """Trim and upper-case a region code; anything but S01..S50 is NULL."""
    v = F.upper(F.regexp_replace(c, _WS, ""))
    return F.when(v.rlike(r"^S(0[1-9]|[1-4][0-9]|50)$"), v)


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den with x/0 = +inf (x > 0), -inf (x < 0), NULL (0/0); NULL in, NULL out."""
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(float("inf")))
              .when(num < 0, F.lit(float("-inf"))))
        .otherwise(F.try_divide(num, den))
    )


def safe_rate(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def is_default(outcome: Column) -> Column:
    """1 if the outcome is 'defaulted', else 0 (NULL outcomes included)."""
    return outcome.eqNullSafe("defaulted").cast("int")


def display_label(c: Column) -> Column:
    """'self_employed' -> 'Self Employed'; NULL stays NULL."""
    return F.initcap(F.translate(c, "_", " "))


def document_status(documented_income: Column) -> Column:
    """Whether the applicant proved an income with documents."""
    return F.when(documented_income.isNull(), F.lit("No Documents Submitted")) \
        .otherwise(F.lit("Documents Submitted"))
