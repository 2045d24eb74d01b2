"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app_name: str = "riskloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC because every timestamp in the feed is UTC
    and month boundaries are taken in UTC.  AQE is on so that shuffle
    partition counts and skewed joins are re-planned at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without one gets a fresh private folder;
    on a cluster a missing setting is an error, because a machine-local
    folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder: computed once, and its lineage ends there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_checked(rows: DataFrame, table: DataFrame, on: str | list[str], most: int = 1_000_000) -> DataFrame:
    """Join many rows with a stored table that is small as a rule.

    The table is broadcast if it has at most ``most`` rows, so the rows are
    not shuffled and a frequent key is no burden; a larger one is joined by key.
    """
    small = table.limit(most + 1).count() <= most
    return rows.join(F.broadcast(table) if small else table, on)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def ship_library_with_tasks() -> None:
    """Let Python tasks run this library's functions without it being installed.

    Functions handed to ``mapInPandas`` refer to helpers and classes of this
    package.  By default they are pickled by reference, so every executor
    would have to import the package from its own path.  Registering the
    package with PySpark's cloudpickle sends their code with the task
    instead, so jobs run whether or not the package was installed on the
    cluster or shipped with ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if not cloudpickle.list_registry_pickle_by_value() >= {package.__name__}:
        cloudpickle.register_pickle_by_value(package)
