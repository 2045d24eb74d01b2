"""Ingest jobs: data-quality checks of the feed, CSV upload parsing and
scoring, the day-by-day upsert of the current table, and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import utc_date
from riskloom.operators import quality, trees
from riskloom.operators.features import with_features
from riskloom.plans.context import LoanData
from riskloom.plans.eda import rule_report
from riskloom.schema import FEED_SCHEMA
from riskloom.session import run_dir
from riskloom.sources import csv_uploads, feed, models
from riskloom.sources.keyed_store import KeyedStore

#: Days merged into the stored table before it is rewritten as a whole.
COMPACT_EVERY = 30


def validate_applications(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows and applicants breaking each data-quality rule; breaking rows go to a quarantine table."""
    raw = feed.feed_from_dir(spark, data_dir)
    flagged = quality.flag_rules(raw)
    repeats = quality.exact_repeats(raw)
    quarantine = quarantine or run_dir(spark, "feed_quarantine")
    bad = flagged.select("*", F.explode("rules").alias("rule")).drop("rules")
    rep = repeats.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies").withColumn("rule", F.lit("exact_repeat"))
    bad.unionByName(rep).write.mode("overwrite").partitionBy("rule").parquet(quarantine)
    return quality.rule_counts(flagged, repeats, spark)


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_uploads.parse_uploads(csv_uploads.read_lines(spark, data_dir))


def ingest_csv_uploads(spark: SparkSession, data_dir: str, output: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Typed applications from CSV uploads; malformed lines go to a quarantine table."""
    parsed = parsed_uploads(spark, data_dir)
    output = output or run_dir(spark, "uploaded_applications")
    quarantine = quarantine or run_dir(spark, "upload_quarantine")
    good = csv_uploads.accepted(parsed)
    good.write.mode("overwrite").parquet(output)
    csv_uploads.rejected(parsed).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(good.schema).parquet(output)


def score_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frozen model's margin and hazard ratio for every accepted upload line."""
    good = csv_uploads.accepted(parsed_uploads(spark, data_dir))
    feats = with_features(good, keep=["file_name", "line_no", "applicant_id"])
    ensembles = LoanData(spark, data_dir).ensembles
    return trees.score(feats, ensembles, keep=["file_name", "line_no", "applicant_id"])


def rule_report_by_upload_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule decision error rates for uploaded applications per upload day."""
    good = csv_uploads.accepted(parsed_uploads(spark, data_dir))
    return rule_report(good, ["upload_date"])


def upsert_applications(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the feed day by day (UTC received date) into a stored current table.

    Each day's records are normalised and merged by applicant_id, where the
    later received_at wins.  A batch is one date; its name holds the number of
    records received for it, so a stopped run resumes with the dates not yet
    applied, and a date that has grown since is merged again, which changes
    nothing else.  The list of dates has one row per calendar day.
    """
    store_root = store_root or run_dir(spark, "current_store")
    store = KeyedStore(spark, store_root, ["applicant_id"], "received_at", FEED_SCHEMA)
    raw = feed.feed_from_dir(spark, data_dir)
    day = utc_date(F.col("received_at"))
    sizes = {r["day"]: r["count"] for r in raw.groupBy(day.alias("day")).count().collect()}
    done = set(store.committed())
    pending = {d: f"{d}_{n}" for d, n in sizes.items() if f"{d}_{n}" not in done}
    if pending:
        names = spark.createDataFrame(list(pending.items()), "_day date, batch string")
        recent = raw.filter(day >= F.lit(min(pending)))
        store.merge_all(feed.normalise(recent).withColumn("_day", day).join(F.broadcast(names), "_day").drop("_day"))
        store.compact(least=COMPACT_EVERY)
    return store.read()


def application_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every version of each application with its time span, so that past decisions can be reproduced.

    The history is written to ``output``, a new folder; by default one under
    the shared folder.
    """
    output = output or run_dir(spark, "application_history")
    feed.application_versions(feed.feed_from_dir(spark, data_dir)).write.parquet(output)
    return spark.read.parquet(output)


def model_store_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store every frozen model as files, read them back and return their nodes."""
    root = root or run_dir(spark, "model_store")
    models.save_models(models.read_models(spark, data_dir), models.read_nodes(spark, data_dir), root)
    params, nodes = models.load_models(spark, root)
    return nodes.join(params.select("model_id", "base_score"), "model_id").select(
        "model_id", "base_score", "tree_id", "node_id", "feature", "threshold", "left_child",
        "right_child", "missing_child", "leaf_value", "cover")
