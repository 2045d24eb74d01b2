"""The raw application feed and the current applications table.

The feed holds one row per received record.  A corrected record repeats
its ``applicant_id`` with a later ``received_at``; exact copies occur.  The
*current applications* table keeps, per applicant, the record with the
greatest ``received_at`` (records tied on both are identical), with its
values normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null, normalise_category, normalise_state
from riskloom.schema import (
    DECISIONS, DOUBLE_COLUMNS, EMPLOYMENT_LEVELS, FEED_COLUMNS, FEED_SCHEMA, OUTCOMES,
)
from riskloom.session import table_path

#: The values that normalised categories can have.
CATEGORIES = {
    "employment_status": EMPLOYMENT_LEVELS, "rule_based_decision": DECISIONS, "actual_outcome": OUTCOMES,
    "state_code": [f"S{i:02d}" for i in range(1, 51)],
}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw feed with its explicit schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def feed_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "loan_applications"))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed from CSV files with a header; columns are matched by name.

    Empty fields are NULL.  Quoted fields may hold commas, doubled quotes, line
    breaks and outer white space.  A missing path or column is an error.
    """
    text = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return text.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA])


def normalised_columns() -> list[Column]:
    """Projection that normalises one feed record, keeping the column order."""
    out = []
    for name in FEED_COLUMNS:
        c = F.col(name)
        if name in DOUBLE_COLUMNS:
            c = nan_to_null(c)
        elif name == "employment_status":
            c = normalise_category(c, EMPLOYMENT_LEVELS, employment=True)
        elif name == "rule_based_decision":
            c = normalise_category(c, DECISIONS)
        elif name == "actual_outcome":
            c = normalise_category(c, OUTCOMES)
        elif name == "state_code":
            c = normalise_state(c)
        out.append(c.alias(name))
    return out


def normalise(feed: DataFrame) -> DataFrame:
    """NaN to NULL; categories trimmed, lower-cased and checked; state codes checked."""
    return feed.select(*normalised_columns())


def latest_per_key(df: DataFrame, key: str | list[str] = "applicant_id",
                   order: str = "received_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Each column is an aggregate of its own (``max_by``), so Spark drops those
    that a job doesn't use and reads only the others from the files.  The
    aggregate combines map-side: a key that holds a large share of the rows is
    reduced inside each input partition before the shuffle.  A later record
    replaces the earlier one wholly, NULL fields included.  ``order`` must not
    be NULL, and rows of a key that tie on it must be copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    return (df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in rest], F.max(order).alias(order))
            .select(*df.columns))


def current_applications(feed: DataFrame) -> DataFrame:
    """Current applications from raw feed rows: normalise, then latest record per applicant.

    Categories are numbers while records are compared: Spark aggregates values
    of fixed width in a hash table, but sorts all rows as soon as one is text.
    """
    levels = {name: F.array(*map(F.lit, values)) for name, values in CATEGORIES.items()}
    numbered = normalise(feed).withColumns({c: F.array_position(of, F.col(c)).cast("int") for c, of in levels.items()})
    return latest_per_key(numbered).withColumns({
        c: F.when(F.col(c).isNotNull(), F.element_at(of, F.col(c))) for c, of in levels.items()})


def application_versions(feed: DataFrame) -> DataFrame:
    """Every version of each application with the time span in which it was the latest known.

    A version holds from ``valid_from`` up to, but not at, ``valid_to``, which
    is NULL on the latest.  ``changed_columns`` names what differs from the
    version before.  Copies of a record count once.
    """
    values = [c for c in FEED_COLUMNS if c not in ("applicant_id", "received_at")]
    records = normalise(feed.dropDuplicates(["applicant_id", "received_at"]))
    in_turn = Window.partitionBy("applicant_id").orderBy("received_at")
    changed = F.array_compact(F.array(*[
        F.when(F.col("_before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]))
    return records.withColumn("_before", F.lag(F.struct(*values)).over(in_turn)).select(
        "applicant_id", F.row_number().over(in_turn).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_turn).alias("valid_to"), changed.alias("changed_columns"), *values)


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications computed from the feed in ``data_dir``."""
    return current_applications(feed_from_dir(spark, data_dir))


def write_current(current: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the current applications table as parquet.

    Rows are clustered by ``applicant_id`` so that files hold disjoint key
    ranges; later merges and lookups by key read fewer files.
    """
    out = current
    if partitions:
        out = out.repartitionByRange(partitions, "applicant_id")
    out.sortWithinPartitions("applicant_id").write.mode("overwrite").parquet(path)
