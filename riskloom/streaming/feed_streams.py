"""The application feed read as a stream.

Every job here is a stateless micro-batch pipeline: ``foreachBatch`` reduces
the epoch's records to one per applicant and merges them into a
:class:`~riskloom.sources.keyed_store.KeyedStore` under the epoch id.  The
store is the state, kept in files rather than a state store, so it grows
with the table rather than the executors' memory; no watermark drops late
records, because a correction may arrive months after the first record.
A replayed epoch (after a failure) finds its batch committed and changes
nothing; a restarted query resumes from its checkpoint.  Every COMPACT_EVERY
epochs, all earlier batches are folded into one base table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import is_default
from riskloom.operators import trees
from riskloom.operators.features import with_features
from riskloom.schema import FEED_SCHEMA
from riskloom.sources import feed
from riskloom.sources.keyed_store import KeyedStore, list_dirs, path_exists

COMPACT_EVERY = 20


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed from a folder of parquet files, or from one file through
    its folder and a file-name filter (the file source watches folders)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, os.path.join(root, "current"), ["applicant_id"], "received_at", FEED_SCHEMA)


def stream_current(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current applications table up to date from the feed stream."""
    store = current_store(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        eid = f"{epoch:012d}"
        store.compact(before=eid, least=COMPACT_EVERY)
        store.merge(feed.normalise(batch), eid)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle,
               os.path.join(root, "checkpoint"))
    return store.read()


RATE_SCHEMA = T.StructType([
    T.StructField("employment_status", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("defaults", T.LongType()),
])


def _latest_results(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    names = [n for n in list_dirs(spark, root) if n.startswith("epoch=")
             and path_exists(spark, os.path.join(root, n, "_SUCCESS"))]
    if before is not None:
        names = [n for n in names if n < f"epoch={before}"]
    if not names:
        return spark.createDataFrame([], RATE_SCHEMA)
    return spark.read.schema(RATE_SCHEMA).parquet(os.path.join(root, sorted(names)[-1]))


def stream_default_rates(spark: SparkSession, source: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Default rates per employment status, kept current with corrections.

    Each epoch finds, for its applicants only, the stored record it would
    replace (a semi-join against the store, which never shuffles the store
    itself), adds the new records' contributions and withdraws the replaced
    ones', and writes the updated counts (one row per status) as that
    epoch's results.
    """
    store = current_store(spark, root)
    results = os.path.join(root, "results")

    def handle(batch: DataFrame, epoch: int) -> None:
        eid = f"{epoch:012d}"
        if path_exists(spark, os.path.join(results, f"epoch={eid}", "_SUCCESS")):
            return
        store.compact(before=eid, least=COMPACT_EVERY)
        cands = feed.latest_per_key(feed.normalise(batch))
        prev = store.read(exclude=[eid]).join(cands.select("applicant_id"), "applicant_id", "left_semi")
        c = cands.select("applicant_id", "received_at", "employment_status", "actual_outcome")
        p = prev.select("applicant_id", F.col("received_at").alias("_p_received"),
                        F.col("employment_status").alias("_p_status"), F.col("actual_outcome").alias("_p_outcome"))
        joined = c.join(p, "applicant_id", "left")
        winners = joined.filter(F.col("_p_received").isNull() | (F.col("received_at") > F.col("_p_received")))
        winners = winners.persist()
        add = winners.select(F.col("employment_status"), F.lit(1).alias("n"),
                             is_default(F.col("actual_outcome")).alias("defaults"))
        sub = winners.filter(F.col("_p_received").isNotNull()).select(
            F.col("_p_status").alias("employment_status"), F.lit(-1).alias("n"),
            (-is_default(F.col("_p_outcome"))).alias("defaults"))
        counts = (_latest_results(spark, results, before=eid).unionByName(add).unionByName(sub)
                  .groupBy("employment_status").agg(F.sum("n").cast("bigint").alias("n"),
                                                    F.sum("defaults").cast("bigint").alias("defaults")))
        store.merge(cands.join(winners.select("applicant_id"), "applicant_id", "left_semi"), eid)
        counts.coalesce(1).write.mode("overwrite").parquet(os.path.join(results, f"epoch={eid}"))
        winners.unpersist()

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle,
               os.path.join(root, "checkpoint"))
    final = _latest_results(spark, results)
    return final.filter(F.col("employment_status").isNotNull() & (F.col("n") > 0)).select(
        "employment_status", "n", "defaults",
        (F.lit(100.0) * F.col("defaults") / F.col("n")).alias("default_rate_pct"))


SCORE_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("applicant_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("hazard_ratio", T.DoubleType()),
])


def stream_scores(spark: SparkSession, source: str, root: str, ensembles: list[trees.Ensemble],
                  thresholds: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving record with every model; the latest record's score wins.

    With ``thresholds`` (``model_id, threshold``, stored before the stream
    starts) each score also carries the decision ``approved``.
    """
    schema = SCORE_SCHEMA
    if thresholds is not None:
        schema = T.StructType(SCORE_SCHEMA.fields + [T.StructField("threshold", T.DoubleType()),
                                                     T.StructField("approved", T.IntegerType())])
    store = KeyedStore(spark, os.path.join(root, "scores"), ["model_id", "applicant_id"], "received_at", schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        cands = feed.latest_per_key(feed.normalise(batch))
        scored = trees.score(with_features(cands, keep=["applicant_id", "received_at"]), ensembles,
                             keep=["applicant_id", "received_at"])
        if thresholds is not None:
            # One threshold per model: broadcast.
            scored = scored.join(F.broadcast(thresholds), "model_id").withColumn(
                "approved", (F.col("hazard_ratio") <= F.col("threshold")).cast("int"))
        eid = f"{epoch:012d}"
        store.compact(before=eid, least=COMPACT_EVERY)
        store.merge(scored, eid)

    run_to_end(read_feed_stream(spark, source, max_files_per_trigger), handle,
               os.path.join(root, "checkpoint"))
    return store.read()
