"""Parsing raw CSV uploads, one row per physical line, by each file's header.

Lines stay distributed throughout: a header table (one row per file) is
joined to the data lines, fields are split outside quotes and typed with checked casts.  A line is rejected when its
field count differs from its header's or when a field fails its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import normalise_category
from riskloom.schema import (
    CSV_LINES_SCHEMA, DECISIONS, EMPLOYMENT_LEVELS, FEED_SCHEMA, OUTCOMES, UPLOAD_VALUE_COLUMNS,
)
from riskloom.session import table_path

# Unicode noncharacters, which no text may hold, stand for field borders and quotes.
_BORDER, _QUOTE = "\ufdd0", "\ufdd1"
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

UPLOAD_COLUMNS = ["applicant_id"] + UPLOAD_VALUE_COLUMNS


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(data_dir, "application_csv_lines"))


def _split_fields(line: Column) -> Column:
    """Fields of one line; a quoted field loses its quotes and '""' becomes '"'."""
    def unquote(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        plain = F.replace(F.replace(inner, F.lit(2 * _QUOTE), F.lit('"')), F.lit(_QUOTE), F.lit('"'))
        quoted = f.startswith(_QUOTE) & f.endswith(_QUOTE) & (F.length(f) >= 2)
        return F.when(quoted, plain).otherwise(F.replace(f, F.lit(_QUOTE), F.lit('"')))

    # Cut at its quotes, every second part of a line, counted from the end, lies
    # outside them; only its commas end a field.
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        (quotes - i) % 2 == 0, F.replace(part, F.lit(","), F.lit(_BORDER))).otherwise(part))
    return F.transform(F.split(F.array_join(parts, _QUOTE), _BORDER, -1), unquote)


def _typed(raw: Column, name: str) -> tuple[Column, Column]:
    """(typed value, failed flag) of one raw field; '' and 'NaN' are NULL."""
    dtype = FEED_SCHEMA[name].dataType.simpleString()
    is_null = raw.isNull() | (raw == "") | (raw == "NaN")
    if dtype in ("bigint", "int"):
        value = F.when(raw.rlike(_INT), raw.try_cast(dtype))
    elif dtype == "double":
        value = F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))
    elif dtype == "boolean":
        value = F.when(raw == "True", F.lit(True)).when(raw == "False", F.lit(False))
    else:
        levels = {"employment_status": EMPLOYMENT_LEVELS, "rule_based_decision": DECISIONS,
                  "actual_outcome": OUTCOMES}.get(name)
        value = normalise_category(raw, levels, employment=name == "employment_status") if levels else raw
        return F.when(~is_null, value).cast(dtype), F.lit(False)
    return F.when(~is_null, value).cast(dtype), ~is_null & value.isNull()


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and ``reason`` (NULL when accepted)."""
    clean = lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    headers = (clean.filter(F.col("line_no") == 1)
               .select("file_name", F.transform(_split_fields(F.col("line")), F.trim).alias("_header")))
    data = clean.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    # One header row per file; the join is planned by size (broadcast when small).
    joined = data.join(headers, "file_name", "left")
    # The split is the costly step.  It is made by a one-row generator so that
    # filters on later columns (accepted/rejected) stop above it: pushed through
    # plain projections they would inline the split once per field reference.
    fields = F.inline(F.array(F.struct(_split_fields(F.col("line")).alias("_fields"))))
    rows = joined.select("file_name", "line_no", "line", "_header", fields)
    count_ok = F.size("_fields") == F.size("_header")
    raw_cols = []
    for name in UPLOAD_COLUMNS:
        pos = F.array_position(F.col("_header"), name).cast("int")
        raw_cols.append(F.when(count_ok & (pos > 0), F.try_element_at(F.col("_fields"), pos)).alias(f"_raw_{name}"))
    raw = rows.select("file_name", "line_no", "line", "_header", count_ok.alias("_count_ok"), *raw_cols)
    typed, failures = [], []
    for name in UPLOAD_COLUMNS:
        value, failed = _typed(F.col(f"_raw_{name}"), name)
        typed.append(value.alias(name))
        failures.append(F.when(failed, F.lit(f"bad_{name}")))
    reason = (F.when(F.col("_header").isNull(), F.lit("no_header"))
              .when(~F.col("_count_ok"), F.lit("field_count"))
              .otherwise(F.try_element_at(F.array_compact(F.array(*failures)), F.lit(1))))
    upload_date = F.to_date(F.regexp_extract("file_name", r"uploads/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    return raw.select("file_name", "line_no", "line", upload_date.alias("upload_date"), *typed,
                      reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "upload_date", *UPLOAD_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
