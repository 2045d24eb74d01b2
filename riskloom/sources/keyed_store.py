"""A stored table merged by key, where the row with the greatest order value wins.

Layout under ``root``: ``batches/batch=<id>/`` holds each applied batch and
doubles as the commit record, since a batch counts only once its write job
has committed (``_SUCCESS``).  The current table is the latest row per key over all committed batches, so
merging is idempotent (re-applying a committed batch is skipped, and a
re-written batch yields the same rows) and order-independent (latest-wins is
commutative).  ``compact`` folds committed batches into a new base version.
Only paths under ``root`` are touched, and nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.feed import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str,
                 schema: T.StructType):
        self.spark, self.root, self.keys, self.order, self.schema = spark, root, keys, order, schema

    def _batch_path(self, batch_id: str) -> str:
        return os.path.join(self.root, "batches", f"batch={batch_id}")

    def committed(self) -> list[str]:
        names = list_dirs(self.spark, os.path.join(self.root, "batches"))
        ids = [n.split("=", 1)[1] for n in names if n.startswith("batch=")]
        return [i for i in ids if path_exists(self.spark, os.path.join(self._batch_path(i), "_SUCCESS"))]

    def is_committed(self, batch_id: str) -> bool:
        return path_exists(self.spark, os.path.join(self._batch_path(batch_id), "_SUCCESS"))

    def merge_all(self, rows: DataFrame) -> None:
        """Apply many batches in one write; column ``batch`` names each row's batch.

        A batch counts once it is marked, after the write.  A stopped run may
        leave files of unmarked batches; their rows are written again later, and
        the latest record per key is the same with either copy.  For the same
        reason a key may have several rows in a batch: reading merges them, so
        the rows are shuffled only once here.
        """
        batches = rows.select(*self.schema.fieldNames(), "batch").hint("rebalance", "batch").persist()
        batches.write.mode("append").partitionBy("batch").parquet(os.path.join(self.root, "batches"))
        for row in batches.select("batch").distinct().collect():
            fs, mark = _fs(self.spark, os.path.join(self._batch_path(row["batch"]), "_SUCCESS"))
            fs.create(mark).close()
        batches.unpersist()

    def merge(self, rows: DataFrame, batch_id: str) -> bool:
        """Apply one batch; returns False when it was already applied."""
        if self.is_committed(batch_id):
            return False
        reduced = latest_per_key(rows.select(*self.schema.fieldNames()), self.keys, self.order)
        reduced.write.mode("overwrite").parquet(self._batch_path(batch_id))
        return True

    def _bases(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.root)
                 if n.startswith("base=") and not n.endswith("_batches")]
        return [n for n in names if path_exists(self.spark, os.path.join(self.root, n, "_SUCCESS"))]

    def _newest_base(self) -> tuple[list[str], set[str]]:
        """The path of the newest base version, if any, and the batches that it holds."""
        bases = self._bases()
        if not bases:
            return [], set()
        path = os.path.join(self.root, bases[-1])
        return [path], {row["batch"] for row in self.spark.read.parquet(path + "_batches").collect()}

    def read(self, exclude: list[str] | None = None) -> DataFrame:
        """The current table: the latest row per key over the base and later batches.

        ``exclude`` leaves out batches (by id) that are not in the base.
        """
        base, covered = self._newest_base()
        skip = covered | set(exclude or [])
        later = [self._batch_path(b) for b in self.committed() if b not in skip]
        if not base + later:
            return self.spark.createDataFrame([], self.schema)
        frames = self.spark.read.schema(self.schema).parquet(*base, *later)
        # A base alone has one row per key already.
        return latest_per_key(frames, self.keys, self.order) if later else frames

    def compact(self, before: str | None = None, least: int = 1) -> None:
        """Fold the committed batches with ids below ``before`` into a new base version (old files stay).

        Nothing happens while fewer than ``least`` of them lie outside the base.
        """
        later = [b for b in self.committed() if before is not None and b >= before]
        _, covered = self._newest_base()
        done = set(self.committed()) - set(later)
        if len(done - covered) < least:
            return
        version = f"base={len(self._bases()):06d}"
        current = self.read(exclude=later)
        # The batch list is written first; the base counts only once its own write commits.
        self.spark.createDataFrame([(b,) for b in sorted(done | covered)], "batch string").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(self.root, version + "_batches"))
        current.write.mode("overwrite").parquet(os.path.join(self.root, version))
